"""Tables that several steps read: written once to the shared folder, then read back."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write a result to a new folder under the shared checkpoint folder and read it back.

    Later steps neither recompute it nor lose it with an executor.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key, divisor: int):
    """crc32 of the key's decimal text modulo `divisor`; splits rows into stable folds. A null key gives null."""
    return F.crc32(key.cast("string").cast("binary")) % divisor
