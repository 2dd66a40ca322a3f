"""Structured Streaming forms of the incremental load, the high-water marks and the labels.

Landed files are read as a file stream with a declared schema. Each micro-batch merges its admitted
bars into the bar store (`foreachBatch`) and writes only the months that they belong to, so its cost does not grow
with the number of earlier batches. A key's winner is the maximum of (fetched_at, close, ...), so a
later version of a bar replaces an earlier one whatever order they arrive in, and a batch replayed after a failure
changes nothing. The
checkpoint in the store folder lets a stopped stream resume without loss or double counting.

The per-ticker cutoff (the last stored date when the stream starts) is not an event-time
watermark: Spark's watermark is global, while this cutoff differs per ticker, so it is a
static per-ticker table joined to each micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import signals
from ..plans import inputs
from ..sources.bars import nan_to_null, valid_close
from ..sources.store import Store, kept
from ..sources.tables import BAR_COLUMNS, SCHEMAS

STREAM_BAR_COLUMNS = [n for n, _ in BAR_COLUMNS] + ["fetched_at"]


def landed_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bar files under `landing_dir` as a stream with the declared landed schema."""
    reader = spark.readStream.schema(SCHEMAS["landed_bars"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stream_cutoffs(watchlist: DataFrame, marks: DataFrame) -> DataFrame:
    """Per watchlist ticker: the last date in the store (any row), NULL when it has none."""
    return watchlist.select("ticker").distinct().join(
        marks.select("ticker", F.col("last_date").alias("cutoff")), "ticker", "left")


def admit(batch: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Rows of watchlist tickers dated after their cutoff with a valid close, one per key."""
    cleaned = batch.filter(valid_close("close")).select(
        "ticker", "date", *[nan_to_null(c) for c in ("open", "high", "low")], "close", "volume",
        *[nan_to_null(c) for c in ("dividends", "stock_splits")], "fetched_at")
    return merge_bars(None, cleaned).join(cutoffs, "ticker").filter(
        F.col("cutoff").isNull() | (F.col("date") > F.col("cutoff"))).drop("cutoff")


def merge_bars(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Union of stored stream bars and new ones; per key the latest fetch wins, then the largest close."""
    rows = incoming if current is None else current.select(*STREAM_BAR_COLUMNS).unionByName(
        incoming.select(*STREAM_BAR_COLUMNS))
    order = ["fetched_at", "close", "open", "high", "low", "volume", "dividends", "stock_splits"]
    best = rows.groupBy("ticker", "date").agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_w"))
    return best.select("ticker", "date", *[F.col(f"_w.{c}").alias(c) for c in order]).select(*STREAM_BAR_COLUMNS)


def _run(query_writer, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def stream_table(store: Store, name: str = "stream_bars") -> DataFrame:
    """The bars a stream has added, one per (ticker, date)."""
    return store.added_bars(name).drop("id").withColumnRenamed("created_at", "fetched_at")


def stream_bar_ingest(spark: SparkSession, source_dir: str, landing_dir: str, store: Store,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      name: str = "stream_bars", on_batch=None, available_now: bool = True) -> DataFrame:
    """Stream landed files into the bar store; returns the bars that this stream has added, after it stops.

    `on_batch(store)` runs after each batch is written.
    """
    cut_name = f"{name}_cutoffs"
    if not store.stored(cut_name):
        store.replace_table(cut_name, stream_cutoffs(store.table("watchlist"), store.marks()), skip_empty=False)
    cutoffs = store.table(cut_name)

    def add(batch: DataFrame, batch_id: int) -> None:
        if store.add_bars(admit(batch, cutoffs).withColumnRenamed("fetched_at", "created_at"), name) and on_batch is not None:
            on_batch(store)

    stream = landed_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(add), os.path.join(store.store_dir, "checkpoints", name), available_now)
    return kept(stream_table(store, name).select(*[n for n, _ in BAR_COLUMNS]))


def stream_high_water_marks(spark: SparkSession, landing_dir: str, store: Store, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None, name: str = "stream_marks",
                            available_now: bool = True) -> DataFrame:
    """Running last valid date, first and last fetch time and row count per ticker seen in the feed.

    A stateful streaming aggregation (state in the checkpoint) emits updated tickers each batch;
    they are upserted into the store table.
    """
    agg = landed_stream(spark, landing_dir, file_glob, max_files_per_trigger).groupBy("ticker").agg(
        F.max(F.when(valid_close("close"), F.col("date"))).alias("last_date"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("rows"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if store.stored(name):
            merged = store.table(name).join(batch.select("ticker"), "ticker", "left_anti").unionByName(batch)
        else:
            merged = batch
        store.replace_table(name, merged)

    _run(agg.writeStream.outputMode("update").foreachBatch(upsert),
         os.path.join(store.store_dir, "checkpoints", name), available_now)
    if not store.stored(name):
        return spark.createDataFrame([], "ticker string, last_date date, first_fetched_at timestamp_ntz, "
                                         "last_fetched_at timestamp_ntz, rows bigint")
    return kept(store.table(name))


def stream_recommendations(spark: SparkSession, source_dir: str, landing_dir: str, store: Store,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           now=None, available_now: bool = True) -> DataFrame:
    """Labels over the stored bars and those that stream in; returns the labels after the stream.

    A stream over the files at hand labels once, after the last of them; a running one after each batch.
    """
    name = "stream_recommendations"

    def relabel(st: Store) -> None:
        windows = st.table("window_params")
        newest = st.marks().agg(F.max("last_date")).first()[0]
        recent = inputs.recent_clean(st.raw_bars(), windows, columns=inputs.CLOSE_ONLY, latest_hint=newest)
        recs = signals.recommendations(recent, windows, st.table("threshold_params"), now)
        st.replace_table(name, recs.select("ticker", "date", "close", "exploration_min", "exploration_max",
                                           "recommendation", "last_updated"), skip_empty=False)

    stream_bar_ingest(spark, source_dir, landing_dir, store, file_glob, max_files_per_trigger,
                      on_batch=None if available_now else relabel, available_now=available_now)
    if available_now or not store.stored(name):
        relabel(store)
    return kept(store.table(name))
