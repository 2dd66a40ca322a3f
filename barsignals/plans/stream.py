"""Streaming views over the landed bars: a table folder that Spark wrote, or files named like
`landed_bars*.parquet` beside the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.store import is_folder
from ..sources.tables import table_path
from ..streaming import ingest as streaming
from .runs import open_store

LANDED_GLOB = "landed_bars*.parquet"


def _landing(spark: SparkSession, base_dir: str) -> tuple[str, str | None]:
    """The folder to stream from, and the names of its files if it holds others too."""
    folder = table_path(base_dir, "landed_bars")
    return (folder, None) if is_folder(spark, folder) else (base_dir, LANDED_GLOB)


def stream_bar_ingest(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed files into the store; returns the bars the stream added."""
    store = open_store(spark, base_dir, store_dir)
    folder, names = _landing(spark, base_dir)
    return streaming.stream_bar_ingest(spark, base_dir, folder, store, names, max_files_per_trigger)


def stream_high_water_marks(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed files into running per-ticker marks; returns the marks."""
    store = open_store(spark, base_dir, store_dir)
    folder, names = _landing(spark, base_dir)
    return streaming.stream_high_water_marks(spark, folder, store, names, max_files_per_trigger)


def stream_recommendations(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                           now=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Label the stored bars and those that have landed, read as a stream; returns the labels."""
    store = open_store(spark, base_dir, store_dir)
    folder, names = _landing(spark, base_dir)
    return streaming.stream_recommendations(spark, base_dir, folder, store, names, max_files_per_trigger, now)
