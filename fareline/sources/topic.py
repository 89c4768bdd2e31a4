"""Reading a message topic, in batch or as a stream.

A topic is read either from a Kafka cluster (``kafka_options``) or from
files that hold rows with the Kafka source's columns (``TOPIC_SCHEMA``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fareline.schemas import TOPIC_SCHEMA

MESSAGE_ID = ["topic", "partition", "offset"]


def file_stream_path(path: str) -> str:
    """File streams need a directory or a glob; a single file is turned into
    a glob that matches only itself."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, path: str | None = None, *,
               kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of a whole topic, from the earliest to the latest offset.

    Saves no position, so every call replays the topic from its start.
    """
    if kafka_options:
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest",
                "minPartitions": str(spark.sparkContext.defaultParallelism)}
        opts.update(kafka_options)
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_topic(spark: SparkSession, path: str | None = None, *,
                 kafka_options: dict[str, str] | None = None,
                 max_records_per_trigger: int | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic, from the earliest record on first start.

    The position is kept in the checkpoint of the query that consumes it.
    ``max_records_per_trigger`` caps the records taken per trigger on Kafka;
    file topics are paced by ``max_files_per_trigger`` (``streaming.feed`` serves
    one in files of a given size).
    """
    if kafka_options:
        # minPartitions splits large offset ranges so a topic with fewer
        # partitions than cores is still decoded by every core, no shuffle.
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "true",
                "minPartitions": str(spark.sparkContext.defaultParallelism)}
        if max_records_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_records_per_trigger)
        opts.update(kafka_options)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_stream_path(path))


def spread(df: DataFrame) -> DataFrame:
    """Deal an input's rows to as many tasks as the session setting
    ``fareline.decode.tasks`` says, before expensive per-row decoding.

    Unset by default: inputs are decoded in their own splits, without a
    shuffle.  The setting helps when a topic or lake is stored as few, large
    row groups.
    """
    tasks = df.sparkSession.conf.get("fareline.decode.tasks", None)
    return df.repartition(int(tasks)) if tasks else df


def holds_copies(kafka_options: dict[str, str] | None) -> bool:
    """Whether a topic source can return copies of one message (equal rows
    at the same topic, partition and offset).  Kafka returns each offset
    once per query, so only file copies of a topic need the check, which
    costs a shuffle."""
    return not kafka_options


def drop_copies(rows: DataFrame, copies: bool) -> DataFrame:
    """One row per message when the source ``holds_copies``.  Rows must be
    functions of the message (they include its id), so equal rows are the
    copies; ``distinct`` removes them with a hash aggregate."""
    return rows.distinct() if copies else rows

