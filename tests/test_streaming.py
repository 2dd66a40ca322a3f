"""Streaming loads over landed files that arrive in several parts, with a stop and restart."""

import os

import pyarrow.parquet as pq

from barsignals.plans import daily
from barsignals.sources.store import Store
from barsignals.streaming import ingest as streaming
from compare import assert_same

# The batch statement of the final stream result: watchlist tickers, after the last stored date,
# valid closes, latest fetch per key.
STREAM_RESULT_SQL = """
WITH marks AS (SELECT ticker, max(date) AS cutoff FROM price_bars GROUP BY ticker),
k AS (
  SELECT l.* FROM landed_bars l JOIN watchlist w USING (ticker) LEFT JOIN marks m USING (ticker)
  WHERE (m.cutoff IS NULL OR l.date > m.cutoff) AND l.close IS NOT NULL AND NOT (l.close::VARCHAR ILIKE '%nan%') AND l.close > 0
),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, close DESC) AS rn FROM k)
SELECT ticker, date, CASE WHEN (open::VARCHAR ILIKE '%nan%') THEN NULL ELSE open END AS open,
       CASE WHEN (high::VARCHAR ILIKE '%nan%') THEN NULL ELSE high END AS high, CASE WHEN (low::VARCHAR ILIKE '%nan%') THEN NULL ELSE low END AS low,
       close, volume, CASE WHEN (dividends::VARCHAR ILIKE '%nan%') THEN NULL ELSE dividends END AS dividends,
       CASE WHEN (stock_splits::VARCHAR ILIKE '%nan%') THEN NULL ELSE stock_splits END AS stock_splits
FROM r WHERE rn = 1
"""

MARKS_SQL = """
SELECT ticker, max(date) FILTER (WHERE close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%') AND close > 0) AS last_date,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS rows
FROM landed_bars GROUP BY ticker
"""


def split_landed(src, landing, parts):
    """Write the landed rows as `parts` files, newest fetches first, so later versions arrive late."""
    table = pq.read_table(os.path.join(src, "landed_bars.parquet"))
    table = table.sort_by([("fetched_at", "descending")])
    n = table.num_rows
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i in range(parts):
        part = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(landing, f"landed_bars-{i:03d}.parquet")
        pq.write_table(part, p)
        paths.append(p)
    return paths


def test_stream_ingest_restart_matches_batch(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01")
    landing = str(tmp_path / "landing")
    hidden = str(tmp_path / "later")
    paths = split_landed(src, hidden, 4)
    os.makedirs(landing)
    store = Store(spark, src, str(tmp_path / "store"))
    # first two files arrive, the stream runs and stops
    for p in paths[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    streaming.stream_bar_ingest(spark, src, landing, store, max_files_per_trigger=1)
    # the rest arrive; a restarted stream resumes from its checkpoint
    for p in paths[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    out = streaming.stream_bar_ingest(spark, src, landing, store, max_files_per_trigger=1)
    assert_same(out, STREAM_RESULT_SQL, src, ["ticker", "date"])
    # a third run with nothing new changes nothing
    again = streaming.stream_bar_ingest(spark, src, landing, store, max_files_per_trigger=1)
    assert again.count() == out.count()


def test_stream_marks_restart_without_double_counting(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    landing = str(tmp_path / "landing")
    hidden = str(tmp_path / "later")
    paths = split_landed(src, hidden, 3)
    os.makedirs(landing)
    store = Store(spark, src, str(tmp_path / "store"))
    os.rename(paths[0], os.path.join(landing, os.path.basename(paths[0])))
    streaming.stream_high_water_marks(spark, landing, store, max_files_per_trigger=1)
    for p in paths[1:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    out = streaming.stream_high_water_marks(spark, landing, store, max_files_per_trigger=1)
    assert_same(out, MARKS_SQL, src, ["ticker"])


def test_stream_recommendations_equal_batch_labels(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01")
    store = Store(spark, src, str(tmp_path / "store"))
    out = streaming.stream_recommendations(spark, src, src, store, "landed_bars*.parquet", 1)
    added = streaming.stream_table(store, "stream_bars")
    # batch labels over the stored bars plus the streamed ones
    raw = daily.inputs.price_bars(spark, src)
    from pyspark.sql import functions as F
    from barsignals.operators import signals
    from barsignals.sources.bars import clean_bars
    from barsignals.sources.tables import BAR_COLUMNS

    both = raw.unionByName(added.select(F.lit(None).cast("long").alias("id"), *[n for n, _ in BAR_COLUMNS],
                                        F.col("fetched_at").alias("created_at")))
    want = signals.recommendations(clean_bars(both), daily.inputs.windows(spark, src),
                                   daily.inputs.thresholds(spark, src))
    cols = ["ticker", "date", "close", "exploration_min", "exploration_max", "recommendation"]
    assert sorted(tuple(r) for r in out.select(*cols).collect()) == sorted(
        tuple(r) for r in want.select(*cols).collect())


def test_folder_table_and_single_file_stream_alike(spark, data_root, tmp_path):
    from barsignals.plans import runs, stream

    src, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables")
    os.makedirs(folder)
    for name in os.listdir(src):
        if name != "landed_bars.parquet":
            os.symlink(os.path.join(src, name), os.path.join(folder, name))
    spark.read.parquet(os.path.join(src, "landed_bars.parquet")).repartition(3).write.parquet(os.path.join(folder, "landed_bars.parquet"))
    for query in (stream.stream_bar_ingest, stream.stream_high_water_marks):
        one, many = (sorted(map(tuple, query(spark, d, str(tmp_path / f"{query.__name__}-{i}")).collect()), key=str) for i, d in enumerate((src, folder)))
        assert one == many and one
    # streamed bars are part of the store that the jobs read
    store = Store(spark, src, str(tmp_path / "stream_bar_ingest-0"))
    stored = store.raw_bars().count()
    assert stored > spark.read.parquet(os.path.join(src, "price_bars.parquet")).count()
    runs.bar_ingest(spark, src, store.store_dir)
    assert store.raw_bars().count() - stored < stored
