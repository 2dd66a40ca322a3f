"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast of small join sides,
# skew-join splitting, partition coalescing) and a broadcast limit Spark checks itself.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "barsignals", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session for command-line runs and tests; clusters pass their own settings."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir` (or set on the context).

    A local session that names none gets a fresh local folder. On a cluster no executor could read
    what another wrote there, so that is an error.
    """
    wanted, current = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    # Spark makes a new folder inside the given one each time it is set, so a folder in use is kept.
    if current and (not wanted or wanted.rstrip("/") in current):
        return current
    if not wanted:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        wanted = tempfile.mkdtemp(prefix="barsignals-ckpt-")
    spark.sparkContext.setCheckpointDir(wanted)
    return spark.sparkContext.getCheckpointDir() or wanted
