"""Session settings and the shared output folder used by jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    * UTC session time zone: ride times are UTC text without an offset, and
      days and hours are UTC days and hours.
    * Duplicate JSON keys keep the last value, as common JSON decoders do,
      instead of failing the parse of the whole message.
    * Adaptive execution re-plans shuffles from runtime sizes and splits
      skewed partitions (one corporate account makes a large share of rides).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is the session's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh temporary folder of its own, which then
    serves as the checkpoint folder of its Spark context.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="fareline-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fareline/{job}-{uuid.uuid4().hex[:12]}"
