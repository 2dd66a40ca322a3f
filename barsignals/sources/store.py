"""The jobs' tables: Parquet tables of Spark's catalog, on top of a read-only folder of given tables.

A store is one database. Its tables lie in the store folder and are changed by replacing partitions
(`spark.sql.sources.partitionOverwriteMode` dynamic): Spark writes the new files aside and exchanges whole
partitions when the job commits. A table that the store does not hold is read from the folder of given tables.

    added_bars        bars that loads and streams added, one row per ticker and date, by month
    snapshots         `<name>_by_date`, one partition per analysis date
    outbox            alert payloads, one partition per run
    any other table   replaced whole, or by groups of tickers where `TICKER_PARTS` says so

With Spark's built-in catalog a new session does not know the tables of an earlier one; they are entered again from
their folders when first used. A result is computed once, kept in the checkpoint folder and returned from there, so
it does not change when its table does.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from .tables import BAR_COLUMNS, SCHEMAS, conform, read_table, table_path

#: Groups of tickers that can be replaced on their own. Other tables are replaced whole.
TICKER_PARTS = {"grid_backtest": 16}

ADDED_BARS = "added_bars"
_VALUES = [name for name, _ in BAR_COLUMNS if name not in ("ticker", "date")]


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def kept(df: DataFrame) -> DataFrame:
    """The rows as they are now, computed once and written to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _overwriting(spark: SparkSession, mode: str):
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, mode)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Store:
    """Tables the jobs read and write: given tables from `source_dir`, job output in `store_dir`."""

    def __init__(self, spark: SparkSession, source_dir: str, store_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.store_dir = store_dir or os.path.join(checkpoint_dir(spark), "barsignals-store", uuid.uuid4().hex)
        self.database = "bars_" + hashlib.sha256(self.store_dir.encode()).hexdigest()[:16]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def _path(self, name: str) -> str:
        return os.path.join(self.store_dir, name)

    def stored(self, name: str) -> bool:
        """Whether the store itself holds the table; enters it in the catalog if only its folder is there."""
        full = f"{self.database}.{name}"
        if self.spark.catalog.tableExists(full):
            return True
        if not path_exists(self.spark, os.path.join(self._path(name), "_SUCCESS")):
            return False
        self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{self._path(name)}'")
        self.spark.catalog.recoverPartitions(full)
        return True

    def has_table(self, name: str) -> bool:
        return self.stored(name) or path_exists(self.spark, table_path(self.source_dir, name))

    def table(self, name: str) -> DataFrame:
        """A table as stored, else as given."""
        if self.stored(name):
            df = self.spark.table(f"{self.database}.{name}").drop("part")
            return conform(df, SCHEMAS[name]) if name in SCHEMAS else df
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        return self.spark.read.parquet(table_path(self.source_dir, name))

    def replace_partitions(self, name: str, df: DataFrame, partition: str, whole: bool = False) -> None:
        """Replace the partitions that `df` has rows for, or the whole table; it is created if need be."""
        full, df = f"{self.database}.{name}", df.select(*[c for c in df.columns if c != partition], partition)
        types = lambda schema: [(f.name, f.dataType) for f in schema]
        if not self.stored(name) or types(self.spark.table(full).schema) != types(df.schema):
            df.limit(0).write.mode("overwrite").option("path", self._path(name)).partitionBy(partition).saveAsTable(full)
        with _overwriting(df.sparkSession, "static" if whole else "dynamic"):
            df.write.mode("overwrite").insertInto(full)

    def _part(self, name: str):
        """The partition of a row: a group of tickers, or 0 in tables that are replaced whole."""
        groups = TICKER_PARTS.get(name, 1)
        return (F.pmod(F.xxhash64("ticker"), F.lit(groups)) if groups > 1 else F.lit(0)).cast("int")

    def replace_table(self, name: str, df: DataFrame, skip_empty: bool = True) -> DataFrame:
        """Replace all rows (and columns) of a table and return them; an empty result keeps the table as it is."""
        df = kept(df)
        empty = df.isEmpty()
        if not (empty and skip_empty):
            # Groups that have no ticker any more go only if the whole table is written.
            self.replace_partitions(name, df.withColumn("part", self._part(name)), "part", whole=empty or name in TICKER_PARTS)
        return df

    def replace_tickers(self, name: str, df: DataFrame, tickers: DataFrame) -> DataFrame:
        """Replace the rows of the given tickers and return the new ones; only the partitions of these tickers are written."""
        df, part = kept(df), self._part(name)
        parts = [r["part"] for r in tickers.select(part.alias("part")).distinct().collect()]
        rows = df.withColumn("part", part)
        if parts and self.stored(name):
            others = self.spark.table(f"{self.database}.{name}").filter(F.col("part").isin(parts)).join(tickers, "ticker", "left_anti")
            rows = rows.unionByName(others)
        if parts:
            self.replace_partitions(name, rows, "part")
        return df

    # ----- bars -------------------------------------------------------------------------
    def added_bars(self, load: str | None = None) -> DataFrame:
        """Bars added to the given ones, all or those of one kind of load."""
        if not self.stored(ADDED_BARS):
            return self.spark.createDataFrame([], SCHEMAS["price_bars"])
        rows = self.spark.table(f"{self.database}.{ADDED_BARS}")
        return conform(rows if load is None else rows.filter(F.col("load") == load), SCHEMAS["price_bars"])

    def raw_bars(self) -> DataFrame:
        """All stored bars: the given or created table price_bars and the added ones."""
        base = self.table("price_bars")
        return base.unionByName(self.added_bars()) if self.stored(ADDED_BARS) else base

    def marks(self) -> DataFrame:
        """High-water marks of the stored bars: per ticker the last date and largest row id.

        Those of the given bars are worked out once; only the added bars are read each time.
        """
        highest = lambda rows: rows.groupBy("ticker").agg(F.max("last_date").alias("last_date"), F.max("max_id").alias("max_id"))
        named = lambda bars: bars.select("ticker", F.col("date").alias("last_date"), F.col("id").alias("max_id"))
        if not self.stored("bar_marks"):
            self.replace_table("bar_marks", highest(named(self.table("price_bars"))), skip_empty=False)
        return highest(self.table("bar_marks").unionByName(named(self.added_bars())))

    def add_bars(self, bars: DataFrame, load: str) -> int:
        """Add clean bars that carry `created_at`; returns how many came.

        Of several versions of a bar the one with the latest created_at stays, then that with the largest close, so
        the order of arrival does not matter and adding bars again changes nothing. Only the months that the bars belong to
        are written.
        """
        bars = kept(bars.withColumn("month", F.date_format("date", "yyyyMM").cast("int")))
        months = bars.groupBy("month").count().collect()
        if not months:
            return 0
        top = self.marks().agg(F.max("max_id")).first()[0] or 0
        order = ["created_at", "close", *[c for c in _VALUES if c != "close"]]
        new = bars.select((F.monotonically_increasing_id() + F.lit(top + 1)).alias("id"), "ticker", "date", *order, F.lit(load).alias("load"), "month")
        if self.stored(ADDED_BARS):
            held = self.spark.table(f"{self.database}.{ADDED_BARS}").filter(F.col("month").isin([r["month"] for r in months]))
            new = held.unionByName(new)
        best = new.groupBy("ticker", "date", "month").agg(F.max(F.struct(*order, (-F.col("id")).alias("older"), "load")).alias("w"))
        columns = [f.name for f in SCHEMAS["price_bars"].fields if f.name not in ("id", "ticker", "date")]
        rows = best.select((-F.col("w.older")).alias("id"), "ticker", "date", *[f"w.{c}" for c in columns], "w.load", "month")
        # One file a month, or several where a month is large: Spark splits such partitions.
        self.replace_partitions(ADDED_BARS, rows.hint("rebalance", "month"), "month")
        return sum(r["count"] for r in months)

    def bars_version(self) -> str:
        """Text that changes when bars are added."""
        return str(tuple(self.added_bars().agg(F.count("*"), F.max("id"), F.max("created_at")).first()))

    def set_covered(self, name: str, version: str) -> None:
        """Note which bars a derived table was made from."""
        self.replace_partitions("covered_bars", self.spark.createDataFrame([(version, name)], "version string, derived string"), "derived")

    def is_current(self, name: str) -> bool:
        """Whether a derived table covers all stored bars."""
        if not (self.stored(name) and self.stored("covered_bars")):
            return False
        return [r["version"] for r in self.table("covered_bars").filter(F.col("derived") == name).collect()] == [self.bars_version()]

    # ----- snapshots, outbox and runs -----------------------------------------------------
    def write_snapshot(self, name: str, df: DataFrame, date_column: str = "analysis_date") -> None:
        """Write dated rows; they replace those of the same dates, and other dates stay as they were."""
        self.replace_partitions(f"{name}_by_date", df, date_column)

    def snapshot(self, name: str) -> DataFrame | None:
        return self.table(f"{name}_by_date") if self.stored(f"{name}_by_date") else None

    def append_outbox(self, run_id: str, payloads: DataFrame) -> DataFrame:
        """Queue the payload rows of one run and return them; a rerun's payloads take their place."""
        payloads = kept(payloads.select("payload"))
        self.replace_partitions("outbox", payloads.withColumn("run", F.lit(run_id)), "run")
        return payloads

    def outbox(self, run_id: str | None = None) -> DataFrame | None:
        """Queued payloads of all runs, or of one."""
        if not self.stored("outbox"):
            return None
        rows = self.table("outbox")
        return (rows if run_id is None else rows.filter(F.col("run") == run_id)).select("payload")

    def run_rows(self, name: str, run: str) -> DataFrame | None:
        """What a run has written to a table that has one partition per run, or None."""
        rows = kept(self.table(name).filter(F.col("run") == run).drop("run")) if self.stored(name) else None
        return None if rows is None or rows.isEmpty() else rows

    # ----- setup and status ---------------------------------------------------------------
    def init_tables(self, names=("price_bars", "window_params", "threshold_params")) -> list[str]:
        """Create each named table, typed and empty, when neither the store nor the source has it."""
        made = [name for name in names if not self.has_table(name)]
        for name in made:
            self.replace_table(name, self.spark.createDataFrame([], SCHEMAS[name]), skip_empty=False)
        return made

    def table_status(self, names) -> DataFrame:
        """Per name: 'missing', 'empty' or 'filled', with the row count (NULL when missing)."""
        out = []
        for name in names:
            if not self.has_table(name):
                out.append((name, "missing", None))
                continue
            n = (self.raw_bars() if name == "price_bars" else self.table(name)).count()
            out.append((name, "empty" if n == 0 else "filled", n))
        schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("status", T.StringType()),
                               T.StructField("row_count", T.LongType())])
        return self.spark.createDataFrame(out, schema)
