"""Typed access to the stored tables.

Tables live as Parquet under one folder, one `<name>.parquet` path per table.
Readers select and cast the declared columns so that every later operator sees
one schema whatever the file carries, and Spark prunes the scan to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_COLUMNS = [
    ("ticker", T.StringType()),
    ("date", T.DateType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("volume", T.LongType()),
    ("dividends", T.DoubleType()),
    ("stock_splits", T.DoubleType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "price_bars": T.StructType(
        [T.StructField("id", T.LongType())]
        + [T.StructField(n, t) for n, t in BAR_COLUMNS]
        + [T.StructField("created_at", T.TimestampNTZType())]
    ),
    "landed_bars": T.StructType(
        [T.StructField(n, t) for n, t in BAR_COLUMNS]
        + [T.StructField("fetched_at", T.TimestampNTZType())]
    ),
    "watchlist": T.StructType(
        [
            T.StructField("ticker", T.StringType()),
            T.StructField("inception_epoch", T.LongType()),
            T.StructField("lookup_failed", T.BooleanType()),
        ]
    ),
    "window_params": T.StructType(
        [
            T.StructField("ticker", T.StringType()),
            T.StructField("window_size", T.IntegerType()),
            T.StructField("last_updated", T.TimestampNTZType()),
            T.StructField("change_reason", T.StringType()),
            T.StructField("performance_score", T.DoubleType()),
        ]
    ),
    "threshold_params": T.StructType(
        [
            T.StructField("ticker", T.StringType()),
            T.StructField("buy_threshold", T.DoubleType()),
            T.StructField("sell_threshold", T.DoubleType()),
            T.StructField("last_updated", T.TimestampNTZType()),
            T.StructField("change_reason", T.StringType()),
            T.StructField("performance_score", T.DoubleType()),
        ]
    ),
    "threshold_log": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("buy_threshold", T.DoubleType()),
            T.StructField("sell_threshold", T.DoubleType()),
            T.StructField("changed_at", T.TimestampNTZType()),
            T.StructField("change_reason", T.StringType()),
            T.StructField("performance_score", T.DoubleType()),
        ]
    ),
}

BAR_SCHEMA = T.StructType([T.StructField(n, t) for n, t in BAR_COLUMNS])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Raise ValueError naming every required column the frame lacks."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn spaces into underscores ('Stock Splits' -> 'stock_splits')."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def conform(df: DataFrame, schema: T.StructType, required=()) -> DataFrame:
    """Project a frame onto a declared schema: cast known columns, add absent optional ones as NULL."""
    df = normalize_names(df)
    require_columns(df, required)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


REQUIRED = {
    "price_bars": ("ticker", "date", "close"),
    "landed_bars": ("ticker", "date", "close"),
    "watchlist": ("ticker",),
    "window_params": ("ticker", "window_size"),
    "threshold_params": ("ticker", "buy_threshold", "sell_threshold"),
}


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Scan one stored table with its declared types; `columns` projects it (pruned at the scan)."""
    df = conform(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name], REQUIRED.get(name, ()))
    if columns is not None:
        df = df.select(*columns)
    return df


def ordered_listing(df: DataFrame, *keys: str) -> DataFrame:
    """A table ordered for display by the given keys (ticker first by default); sorting happens
    only here, at the output."""
    return df.orderBy(*(keys or ("ticker",)))
