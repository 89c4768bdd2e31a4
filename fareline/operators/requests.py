"""Validation and pricing of ride request messages.

A request is a UTF-8 JSON object with a comfort class, a base price per km
and two parties (client and driver), each with a latitude and a longitude::

    {"confort": "standard", "prix_base_per_km": 2,
     "properties-client": {"logitude": .., "latitude": .., "nomclient": ..},
     "properties-driver": {"logitude": .., "latitude": .., "nomDriver": ..}}

Every message gets a status:

* ``skipped``  the payload is JSON null, false, zero, "", [] or {}: nothing
  to price;
* ``rejected`` with the first reason that applies: ``malformed`` (no value,
  not UTF-8, not JSON, or not an object), ``missing_confort`` (class key
  absent, or neither text nor null), ``bad_price`` (price absent or not a
  finite JSON number), ``bad_party`` (a party absent, null, not an object, or
  without finite numeric ``latitude`` and ``logitude``);
* ``accepted`` otherwise.  Unknown keys, odd class text, negative prices and
  out-of-range coordinates are accepted and priced as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import fares
from fareline.functions import json_values as J
from fareline.functions.geo import haversine_km
from fareline.schemas import (CLASS_KEY, CLIENT_KEY, CLIENT_NAME_KEY, COST_KEY,
                              DISTANCE_KEY, DRIVER_KEY, DRIVER_NAME_KEY, LAT_KEY,
                              LON_KEY, PRICE_KEY)

ACCEPTED, SKIPPED, REJECTED = "accepted", "skipped", "rejected"
MALFORMED = "malformed"
MISSING_CONFORT = "missing_confort"
BAD_PRICE = "bad_price"
BAD_PARTY = "bad_party"



def message_text(value: Column) -> Column:
    """The payload as text, NULL unless it is valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _outcome(status: str, reason: str | None) -> Column:
    return F.struct(F.lit(status).alias("s"), F.lit(reason).cast("string").alias("r"))


def decode_requests(messages: DataFrame) -> DataFrame:
    """Classify each message and extract the fields pricing needs.

    Keeps the message columns and adds ``status``, ``reason``, ``confort``,
    ``prix_base_per_km``, ``client_lat``, ``client_lon``, ``driver_lat``,
    ``driver_lon``, ``client_nom``, ``driver_nom`` (NULL unless accepted) and
    ``_doc``, the decoded document (a VARIANT), which ``priced_message``
    reuses.  Each payload is decoded once and each field typed once.
    """
    text = message_text(F.col("value"))
    step = messages.select("*", text.alias("_text")).select(
        "*", J.decode_single(F.col("_text"), T.VariantType()).alias("_doc"))
    d = F.col("_doc")
    t = F.col("_text")
    confort = J.field(d, CLASS_KEY)
    step = J.with_fields_once(step, {
        "_bad": d.isNull() | ~J.looks_like_object(t),
        "_empty": J.is_empty_document(t),
        "_has_class": confort.isNotNull() & J.is_text_or_null(confort),
        "_confort": J.as_text(confort),
        "_price": J.as_finite_number(J.field(d, PRICE_KEY)),
        "_c_lat": J.as_finite_number(J.field(d, CLIENT_KEY, LAT_KEY)),
        "_c_lon": J.as_finite_number(J.field(d, CLIENT_KEY, LON_KEY)),
        "_d_lat": J.as_finite_number(J.field(d, DRIVER_KEY, LAT_KEY)),
        "_d_lon": J.as_finite_number(J.field(d, DRIVER_KEY, LON_KEY)),
        "_c_nom": J.as_text(J.field(d, CLIENT_KEY, CLIENT_NAME_KEY)),
        "_d_nom": J.as_text(J.field(d, DRIVER_KEY, DRIVER_NAME_KEY)),
    })
    c = {n: F.col(f"_{n}") for n in ("c_lat", "c_lon", "d_lat", "d_lon")}
    outcome = (
        F.when(t.isNull(), _outcome(REJECTED, MALFORMED))
        .when(F.col("_empty"), _outcome(SKIPPED, None))
        .when(F.col("_bad"), _outcome(REJECTED, MALFORMED))
        .when(~F.col("_has_class"), _outcome(REJECTED, MISSING_CONFORT))
        .when(F.col("_price").isNull(), _outcome(REJECTED, BAD_PRICE))
        .when(c["c_lat"].isNull() | c["c_lon"].isNull()
              | c["d_lat"].isNull() | c["d_lon"].isNull(),
              _outcome(REJECTED, BAD_PARTY))
        .otherwise(_outcome(ACCEPTED, None)))
    step = step.select("*", outcome.alias("_outcome"))
    ok = F.col("_outcome.s") == ACCEPTED
    return step.select(
        *messages.columns, "_doc",
        F.col("_outcome.s").alias("status"),
        F.col("_outcome.r").alias("reason"),
        F.when(ok, F.col("_confort")).alias("confort"),
        F.when(ok, F.col("_price")).alias("prix_base_per_km"),
        F.when(ok, c["c_lat"]).alias("client_lat"),
        F.when(ok, c["c_lon"]).alias("client_lon"),
        F.when(ok, c["d_lat"]).alias("driver_lat"),
        F.when(ok, c["d_lon"]).alias("driver_lon"),
        F.when(ok, F.col("_c_nom")).alias("client_nom"),
        F.when(ok, F.col("_d_nom")).alias("driver_nom"),
    )


def price(accepted: DataFrame, tariff: dict[str, float] | None = None) -> DataFrame:
    """Add ``distance_km`` and ``travel_cost`` to accepted requests.

    Distance is the great-circle distance between client and driver; the
    cost is base price x unrounded distance x class multiplier.  Both are
    rounded to cents of their exact double value, ties to the even cent.
    """
    km = haversine_km(F.col("client_lat"), F.col("client_lon"),
                      F.col("driver_lat"), F.col("driver_lon"))
    step = accepted.select("*", km.alias("_km"))
    cost = fares.travel_cost(F.col("prix_base_per_km"), F.col("_km"),
                             fares.comfort_multiplier(F.col("confort"), tariff))
    return step.select(
        *accepted.columns,
        fares.round_cents(F.col("_km")).alias(DISTANCE_KEY),
        fares.round_cents(cost).alias(COST_KEY))


def flat_priced(priced: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Accepted, priced requests as flat rides keyed by their message
    position, without writing and decoding the priced message again."""
    ts = F.current_timestamp() if ingest_time is None else ingest_time
    return priced.select(
        "topic", "partition", "offset", "confort", "prix_base_per_km",
        "client_nom", "driver_nom", DISTANCE_KEY, COST_KEY,
        ts.alias("agent_timestamp"),
        F.struct(F.col("client_lat").alias("lat"), F.col("client_lon").alias("lon"))
        .alias("client_location"),
        F.struct(F.col("driver_lat").alias("lat"), F.col("driver_lon").alias("lon"))
        .alias("driver_location"))


def priced_message(priced: DataFrame) -> Column:
    """JSON text of the priced request: every key of the request, unknown
    ones included, with ``distance_km`` and ``travel_cost`` set to the row's
    values (earlier values of those keys are replaced)."""
    obj = F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")
    kept = F.map_filter(obj, lambda k, v: ~k.isin(DISTANCE_KEY, COST_KEY))
    added = F.create_map(
        F.lit(DISTANCE_KEY), F.col(DISTANCE_KEY).cast("variant"),
        F.lit(COST_KEY), F.col(COST_KEY).cast("variant"))
    return F.to_json(F.map_concat(kept, added))


PRICED_COLUMNS = ["partition", "offset", "confort", "prix_base_per_km",
                  "client_lat", "client_lon", "driver_lat", "driver_lon",
                  DISTANCE_KEY, COST_KEY]


def outcomes_by_hour(decoded: DataFrame) -> DataFrame:
    """Request-feed health per UTC hour of the record time: messages,
    accepted, skipped and rejected counts, and the rejected share.  Expects
    one row per message (copies removed)."""
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    counts = decoded.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"))
    return counts.withColumn("rejected_share", F.col("rejected") / F.col("messages"))


def audit_fares(messages: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Priced messages whose published distance or cost isn't what pricing the
    same request gives.

    ``distance_km`` and ``travel_cost`` are the published values, NULL when absent
    or not a finite JSON number; ``right_distance_km`` and ``right_travel_cost`` the
    right ones.  A message comes out if a published value is NULL or off by more
    than ``tolerance``.  Messages that pricing would not accept are left out.
    """
    accepted = decode_requests(messages).where(F.col("status") == ACCEPTED)
    published = {name: J.as_finite_number(J.field(F.col("_doc"), name)) for name in (DISTANCE_KEY, COST_KEY)}
    both = price(J.with_fields_once(accepted, {f"_{name}": value for name, value in published.items()}))
    off = F.lit(False)
    for name in published:
        off = off | F.col(f"_{name}").isNull() | (F.abs(F.col(f"_{name}") - F.col(name)) > tolerance)
    return both.where(off).select(
        "topic", "partition", "offset", "confort", *(F.col(f"_{name}").alias(name) for name in published),
        *(F.col(name).alias(f"right_{name}") for name in published))
