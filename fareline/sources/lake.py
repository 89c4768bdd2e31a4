"""Reading the JSON lake of flat rides.

The lake holds one flat ride per line (``object_name``, ``body``).  Bodies are
decoded with a declared schema in one pass; each field is kept as a VARIANT
so that its JSON type can be checked exactly, then cast to the flat ride
types.  Lines whose body is not one JSON object are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import json_values as J
from fareline.functions.timefmt import parse_utc_text
from fareline.schemas import FLAT_RIDE_FIELDS
from fareline.sources.topic import spread

# Declared schema of a lake body: the nine flat-ride keys, each a VARIANT.
LAKE_BODY_SCHEMA = T.StructType(
    [T.StructField(name, T.VariantType()) for name in FLAT_RIDE_FIELDS])


def read_lake_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw lake table: ``object_name`` and ``body`` text per line."""
    return spark.read.parquet(path).select("object_name", "body")


def read_lake_json_files(spark: SparkSession, path: str) -> DataFrame:
    """A lake stored as JSON files (one ride per line, as the delivery
    stream writes it) in the raw shape: ``object_name`` is the line's own
    ``object_name`` key, else the file path, and ``body`` the line text."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(
        F.coalesce(F.get_json_object("value", "$.object_name"),
                   F.input_file_name()).alias("object_name"),
        F.col("value").alias("body"))


def _location(doc: Column) -> Column:
    return F.struct(
        J.as_finite_number(J.field(doc, "lat")).alias("lat"),
        J.as_finite_number(J.field(doc, "lon")).alias("lon"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode lake lines into flat rides.

    Adds ``is_ride`` (the body is one JSON object) and the flat ride columns.
    A missing key, a value of another JSON type, a NaN or infinite number or
    an unreadable time gives NULL; a missing location gives a location with
    NULL ``lat`` and ``lon``.  Text is kept exactly.
    """
    doc = J.decode_single(F.col("body"), LAKE_BODY_SCHEMA)
    parsed = lines.select("*", doc.alias("_doc"))
    d = F.col("_doc")
    is_ride = d.isNotNull() & J.looks_like_object(F.col("body"))
    ts = parse_utc_text(J.as_text(d["agent_timestamp"]))
    typed = J.with_fields_once(parsed, {
        "is_ride": is_ride,
        "confort": J.as_text(d["confort"]),
        "prix_base_per_km": J.as_finite_number(d["prix_base_per_km"]),
        "client_nom": J.as_text(d["client_nom"]),
        "driver_nom": J.as_text(d["driver_nom"]),
        "distance_km": J.as_finite_number(d["distance_km"]),
        "travel_cost": J.as_finite_number(d["travel_cost"]),
        "agent_timestamp": ts,
        "client_location": _location(d["client_location"]),
        "driver_location": _location(d["driver_location"]),
    })
    return typed.drop("_doc").withColumn("dt", F.to_date("agent_timestamp"))


LAKE_COLUMNS = ["object_name"] + FLAT_RIDE_FIELDS + ["dt"]


def lake_rides(lines: DataFrame, *, distinct_lines: bool = True,
               columns: list[str] | None = None) -> DataFrame:
    """Lake rides: one row per readable line, with all or the given columns.

    Lines repeated with equal ``object_name`` and ``body`` count once.
    Decoded columns are functions of the line, so the repeat check is a
    ``distinct`` over (object_name, SHA-256 of the body, decoded columns): a
    hash aggregate that drops repeats before the shuffle and carries decoded
    values instead of the raw text.  A line that re-stores an older ride
    under a new time is its own row.  ``distinct_lines=False`` skips the
    check for results that repeats cannot change (such as the newest time).
    """
    lines = spread(lines)
    if not distinct_lines:
        return decode_lines(lines).where("is_ride").select(*(columns or LAKE_COLUMNS))
    decoded = decode_lines(
        lines.select("object_name", "body",
                     F.unhex(F.sha2(F.col("body"), 256)).alias("_body_sha")))
    kept = columns or LAKE_COLUMNS
    key = ["_body_sha"] if "object_name" in kept else ["_body_sha", "object_name"]
    return decoded.where("is_ride").select(*key, *kept).distinct().select(*kept)


def lake_quarantine(lines: DataFrame) -> DataFrame:
    """Lines whose body is not one JSON object (empty, truncated, not JSON),
    unchanged, with the reason.

    Only well-formedness is checked (the decoder builds no values), which
    is about three times cheaper than decoding the rides.
    """
    typed = J.with_fields_once(spread(lines).select("object_name", "body"), {
        "is_ride": J.is_object_document(F.col("body")),
    })
    return (typed.where(~F.col("is_ride"))
            .select("object_name", "body", F.lit("not_json_object").alias("reason"))
            .distinct())


_TIME_SCHEMA = T.StructType([T.StructField("agent_timestamp", T.VariantType())])


def ride_times(lines: DataFrame) -> DataFrame:
    """``agent_timestamp`` of every readable lake line, decoding only that
    key (for the newest time, which repeated lines cannot change)."""
    doc = J.decode_single(F.col("body"), _TIME_SCHEMA)
    parsed = spread(lines).select("body", doc.alias("_doc"))
    d = F.col("_doc")
    typed = J.with_fields_once(parsed, {
        "is_ride": d.isNotNull() & J.looks_like_object(F.col("body")),
        "agent_timestamp": parse_utc_text(J.as_text(d["agent_timestamp"])),
    })
    return typed.where("is_ride").select("agent_timestamp")
