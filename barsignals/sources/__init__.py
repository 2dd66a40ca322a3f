"""Table readers, bar validation, ingest and table writers."""
