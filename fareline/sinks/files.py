"""Table and file sinks: quarantine, JSON lake, warehouse, hourly table,
search-index documents.

Writers that may be retried by a stream take a ``batch_id`` and overwrite
only the folders of that batch, so a retried batch replaces its own output
instead of adding to it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.timefmt import iso_utc_text, parse_utc_text
from fareline.operators.revenue import merge_hourly
from fareline.schemas import (FLAT_RIDE_FIELDS, FLAT_RIDE_SCHEMA, HOURLY_REVENUE_SCHEMA,
                              LOCATION_TYPE, SEARCH_INDEX)
from fareline.sinks import versions
from fareline.sinks.tables import read_stored

_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def balanced(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Ask adaptive execution for output tasks of an even size per partition
    value: a busy day is split over several files, quiet days are packed
    together, instead of every task writing a small file into every folder."""
    return rows.hint("rebalance", *partition_columns)


def write_quarantine(rows: DataFrame, path: str, batch_id: int | None = None, dealt: bool = False) -> None:
    """Write set-aside rows unchanged (plus their reason, if any);
    ``dealt`` ones are written by the tasks they are in."""
    rows = rows if dealt else balanced(rows)
    if batch_id is None:
        rows.write.mode("append").parquet(path)
    else:
        (rows.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**_DYNAMIC)
         .partitionBy("batch_id").parquet(path))


# --- JSON lake ----------------------------------------------------------------

def lake_json_rows(rides: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Flat rides as JSON lake rows: the time as UTC text without offset and
    ``dt``, the UTC day, as partition column."""
    extra = list(extra_columns or [])
    if "object_name" in rides.columns and "object_name" not in extra:
        extra = ["object_name"] + extra
    cols = [F.col(c) for c in extra]
    for name in FLAT_RIDE_FIELDS:
        if name == "agent_timestamp":
            cols.append(iso_utc_text(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    cols.append(F.to_date("agent_timestamp").alias("dt"))
    return rides.select(*cols)


def write_lake_json(rides: DataFrame, path: str, *,
                    extra_columns: list[str] | None = None,
                    batch_id: int | None = None) -> None:
    """Write flat rides as JSON lines partitioned by ``dt`` with nulls
    written out.  With ``batch_id``, the rows go under
    ``dt=<day>/batch_id=<n>`` and a rerun of the batch replaces them."""
    rows = balanced(lake_json_rows(rides, extra_columns), "dt")
    writer_opts = {"ignoreNullFields": "false"}
    if batch_id is None:
        rows.write.mode("append").options(**writer_opts).partitionBy("dt").json(path)
    else:
        (rows.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**writer_opts, **_DYNAMIC)
         .partitionBy("dt", "batch_id").json(path))


def read_lake_json(spark: SparkSession, path: str, *,
                   extra_columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read a JSON lake written by ``write_lake_json`` with a declared schema;
    ``agent_timestamp`` is read back from its UTC text."""
    fields = [T.StructField(n, T.DataType.fromDDL(t)) for n, t in (extra_columns or [])]
    fields.append(T.StructField("object_name", T.StringType()))
    for name in FLAT_RIDE_FIELDS:
        if name in ("confort", "client_nom", "driver_nom", "agent_timestamp"):
            fields.append(T.StructField(name, T.StringType()))
        elif name.endswith("_location"):
            fields.append(T.StructField(name, LOCATION_TYPE))
        else:
            fields.append(T.StructField(name, T.DoubleType()))
    fields.append(T.StructField("dt", T.DateType()))
    df = read_stored(spark, path, T.StructType(fields), "json")
    return df.withColumn("agent_timestamp", parse_utc_text(F.col("agent_timestamp")))


# --- warehouse and hourly tables ---------------------------------------------

def append_warehouse(rides: DataFrame, path: str, table: str | None = None) -> None:
    """Append rows to a warehouse table partitioned by ``dt``: a Parquet
    folder, or a catalog table when ``table`` is given."""
    rows = rides if "dt" in rides.columns else rides.withColumn(
        "dt", F.to_date("agent_timestamp"))
    writer = balanced(rows, "dt").write.mode("append").partitionBy("dt")
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.parquet(path)


def read_warehouse(spark: SparkSession, path: str, keys: str = "object_name string") -> DataFrame:
    """A warehouse table of flat rides written by ``append_warehouse``, with the
    ``keys`` that its rides came with."""
    return read_stored(spark, path, T.StructType(
        [*T.StructType.fromDDL(keys).fields, *FLAT_RIDE_SCHEMA.fields, T.StructField("dt", T.DateType())]))


def write_hourly_table(hourly: DataFrame, path: str) -> None:
    """Write the hourly revenue table partitioned by ``dt`` (the window's UTC
    day), so reports on one day read one folder.

    An earlier table at ``path`` stays in place until the new one is complete,
    and may be what ``hourly`` is made from.
    """
    rows = balanced(hourly.select("window_start", "confort", "cluster_id", "revenue_eur",
                                  F.to_date("window_start").alias("dt")), "dt")
    versions.enter(hourly.sparkSession, path, lambda folder: rows.write.partitionBy("dt").parquet(folder))


def replace_hourly_table(spark: SparkSession, path: str) -> None:
    """Replace a stored hourly table with its merged rows, one per hour, class
    and zone."""
    write_hourly_table(merge_hourly(read_hourly_table(spark, path)), path)


def read_hourly_table(spark: SparkSession, path: str, *, with_day: bool = False) -> DataFrame:
    """The hourly revenue table last written at ``path``; ``with_day`` keeps its
    ``dt`` partition column so that day filters prune folders."""
    schema = T.StructType(list(HOURLY_REVENUE_SCHEMA.fields)
                          + [T.StructField("dt", T.DateType())])
    cols = ["window_start", "confort", "cluster_id", "revenue_eur"] + (["dt"] if with_day else [])
    return read_stored(spark, versions.latest(spark, path) or path, schema).select(*cols)


# --- search index ---------------------------------------------------------------

INDEX_MAPPING = {
    "mappings": {"properties": {
        "agent_timestamp": {"type": "date"},
        "client_location": {"type": "geo_point"},
        "driver_location": {"type": "geo_point"},
        "confort": {"type": "keyword"},
    }}
}


def ensure_index(spark: SparkSession, path: str, index_name: str = SEARCH_INDEX) -> None:
    """Create the index if it is missing: its mapping (times as dates,
    locations as geo points) is written once under ``_mapping``; an existing
    mapping is left as it is."""
    mapping = spark.createDataFrame([(json.dumps(INDEX_MAPPING),)], "value string")
    mapping.coalesce(1).write.mode("ignore").text(f"{path}/_mapping/{index_name}")


def write_index_bulk(docs: DataFrame, path: str, batch_id: int | None = None,
                     index_name: str = SEARCH_INDEX, dealt: bool = False) -> None:
    """Store search-index documents under their ids in a folder per index,
    creating the index first if it is missing.

    Each line holds ``doc_id``, ``index_name`` and ``document`` (the JSON
    text).  With ``batch_id`` a rerun of a batch replaces its own files;
    readers keep one document per id, so re-sent documents replace.
    ``dealt`` ones are written by the tasks they are in.
    """
    ensure_index(docs.sparkSession, path, index_name)
    docs = docs if dealt else balanced(docs)
    if batch_id is None:
        # A full build replaces the documents of the indexes it writes.
        (docs.write.mode("overwrite").options(**_DYNAMIC)
         .partitionBy("index_name").json(path))
    else:
        (docs.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**_DYNAMIC)
         .partitionBy("index_name", "batch_id").json(path))


def read_index_bulk(spark: SparkSession, path: str,
                    index_name: str = SEARCH_INDEX) -> DataFrame:
    """Documents of one index.  Writers replace documents by id (a rerun
    overwrites its own folders), so each id is stored once."""
    schema = "doc_id string, document string, index_name string"
    docs = spark.read.schema(schema).json(path).where(
        F.col("index_name") == index_name)
    return docs.select("doc_id", "index_name", "document")
