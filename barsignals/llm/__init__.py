"""Operators that prepare text corpora for language-model training: filtering, duplicates, counting, mixing, search, scoring."""
