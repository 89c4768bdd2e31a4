"""Zone tagging and revenue roll-ups over flat rides.

All roll-ups group with NULL keys as their own groups and compare class text
exactly (``high`` is not ``hight``).  ``rides`` counts rows; ``revenue_eur``
sums the non-null fares as exact decimals and is NULL when there are none.
Spark aggregates partially before the shuffle, so a hot key (one large
account, one busy zone) costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.functions.fares import money_sum
from fareline.functions.geo import on_tile_map, tile_xy
from fareline.functions.zones import with_nearest_zone, zone_grid


def assign_zone(rides: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``cluster_id``: the zone whose centroid is nearest to the client
    position (squared Euclidean distance in degrees, ties to the lowest id);
    NULL when the client latitude or longitude is NULL."""
    return with_nearest_zone(rides, F.col("client_location.lat"), F.col("client_location.lon"), zone_grid(centroids))


def _totals(rides: DataFrame, keys: list) -> DataFrame:
    return rides.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rides"),
        money_sum(F.col("travel_cost")).alias("revenue_eur"))


def revenue_by_comfort(rides: DataFrame) -> DataFrame:
    """Rides and revenue per comfort class."""
    return _totals(rides, ["confort"]).select("confort", "rides", "revenue_eur")


def revenue_by_cluster(zoned: DataFrame) -> DataFrame:
    """Rides and revenue per zone (NULL zone included)."""
    return _totals(zoned, ["cluster_id"]).select("cluster_id", "rides", "revenue_eur")


def revenue_by_cluster_comfort(zoned: DataFrame) -> DataFrame:
    """Rides and revenue per zone and comfort class."""
    return _totals(zoned, ["cluster_id", "confort"]).select(
        "cluster_id", "confort", "rides", "revenue_eur")


def daily_revenue_by_cluster_comfort(zoned: DataFrame) -> DataFrame:
    """Rides with a time, per UTC day, zone and class."""
    timed = zoned.where(F.col("agent_timestamp").isNotNull()).withColumn(
        "day", F.to_date("agent_timestamp"))
    return _totals(timed, ["day", "cluster_id", "confort"]).select(
        "day", "cluster_id", "confort", "rides", "revenue_eur")


def hourly_revenue(zoned: DataFrame) -> DataFrame:
    """Revenue per UTC hour, class and zone: the hourly revenue table.

    Rides without a time are left out; ``window_start`` is the start of the
    ride's UTC hour.
    """
    timed = zoned.where(F.col("agent_timestamp").isNotNull()).withColumn(
        "window_start", F.date_trunc("hour", "agent_timestamp"))
    return timed.groupBy("window_start", "confort", "cluster_id").agg(
        money_sum(F.col("travel_cost")).alias("revenue_eur"))


def revenue_by_hour_of_day(rides: DataFrame) -> DataFrame:
    """Demand profile: rides and revenue per UTC hour of the day (0-23) and
    class, over every ride with a time, for dispatch planning."""
    timed = rides.where(F.col("agent_timestamp").isNotNull()).withColumn(
        "hour", F.hour("agent_timestamp"))
    return _totals(timed, ["hour", "confort"]).select("hour", "confort", "rides", "revenue_eur")


def top_clients(rides: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client accounts with the highest revenue (rank 1 first; ties
    to the smaller name, accounts without revenue last; rides without a
    client name are left out).

    One account can make a large share of all rides; the partial aggregate
    before the shuffle reduces it to one row per task, and only the per-client
    totals are ordered.
    """
    totals = _totals(rides.where(F.col("client_nom").isNotNull()), ["client_nom"])
    order = [F.col("revenue_eur").desc_nulls_last(), F.col("client_nom").asc()]
    ranked = totals.orderBy(*order).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "client_nom", "revenue_eur", "rides")


def merge_hourly(hourly: DataFrame) -> DataFrame:
    """Merge partial rows of a stored hourly table: one row per hour, class
    and zone, adding up all rows of a key (repeats included, since each row
    is a partial update).  The total revenue is unchanged."""
    return hourly.groupBy("window_start", "confort", "cluster_id").agg(
        money_sum(F.col("revenue_eur")).alias("revenue_eur"))


def top_zones(by_cluster: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` zones with the highest revenue, rank 1 first; ties go to the
    lower zone id and zones without revenue rank last.

    The input has one row per zone, so ordering it is a small job.
    """
    order = [F.col("revenue_eur").desc_nulls_last(), F.col("cluster_id").asc()]
    ranked = (by_cluster.where(F.col("cluster_id").isNotNull())
              .orderBy(*order).limit(k))
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cluster_id", "revenue_eur", "rides")


def location_grid(rides: DataFrame, party: str = "client", zoom: int = 12) -> DataFrame:
    """Ride counts per Web-Mercator map tile of the client or driver position.

    Rides whose position is missing or off the map are left out.
    """
    loc = F.col(f"{party}_location")
    lat, lon = loc["lat"], loc["lon"]
    x, y = tile_xy(lat, lon, zoom)
    return (rides.where(on_tile_map(lat, lon))
            .select(x.alias("x"), y.alias("y"))
            .groupBy("x", "y").agg(F.count(F.lit(1)).alias("rides"))
            .select(F.lit(zoom).cast("int").alias("zoom"), "x", "y", "rides"))


def reconcile_hourly(stored: DataFrame, zoned: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Hours, classes and zones whose stored revenue isn't that of the rides.

    ``stored`` is an hourly table (rows of a key add up), ``zoned`` the archived
    rides with their zone.  A side without the key, or without any amount for it,
    has NULL.  A row comes out if one side is NULL or the two differ by more than
    ``tolerance`` euros; ``difference_eur`` counts a NULL as 0.

    Both sides are added up in one aggregation, each in a column of its own.
    """
    keys = ["window_start", "confort", "cluster_id"]
    nothing = F.lit(None).cast("double")
    archived = zoned.where(F.col("agent_timestamp").isNotNull()).select(
        F.date_trunc("hour", "agent_timestamp").alias("window_start"), "confort", "cluster_id",
        nothing.alias("stored"), F.col("travel_cost").alias("lake"))
    both = stored.select(*keys, F.col("revenue_eur").alias("stored"), nothing.alias("lake")).unionByName(archived)
    totals = both.groupBy(*keys).agg(money_sum(F.col("stored")).alias("stored_eur"), money_sum(F.col("lake")).alias("lake_eur"))
    difference = F.coalesce("stored_eur", F.lit(0.0)) - F.coalesce("lake_eur", F.lit(0.0))
    one_sided = F.col("stored_eur").isNull() != F.col("lake_eur").isNull()
    return totals.withColumn("difference_eur", difference).where(one_sided | (F.abs("difference_eur") > tolerance))
