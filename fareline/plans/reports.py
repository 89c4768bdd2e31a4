"""Composed reports over the lake and the hourly revenue table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.revenue import merge_hourly


def latest_day(rides: DataFrame) -> Column:
    """UTC date of the newest ride (times that are NULL are ignored), as a
    scalar subquery; NULL when no ride has a time."""
    return rides.select(F.to_date(F.max("agent_timestamp"))).scalar()


def on_day(window_start: Column, day: Column) -> Column:
    """``window_start`` falls on UTC date ``day``, written as a time range so
    that file statistics (and a ``dt`` partition filter) can skip data."""
    start = day.cast("timestamp")
    return (window_start >= start) & (window_start < start + F.expr("INTERVAL 1 DAY"))


def latest_day_revenue(rides: DataFrame, hourly: DataFrame) -> DataFrame:
    """Revenue per hour, class and zone on the day of the newest ride.

    The day comes from the rides, not from today's date nor the hourly
    table.  Rows of the hourly table with equal keys are added up.  Ordered
    by ``window_start``; empty when no ride has a time or the hourly table
    has no row on that day.
    """
    day = latest_day(rides)
    rows = hourly.where(on_day(F.col("window_start"), day))
    if "dt" in hourly.columns:
        # A table partitioned by day: the same day as a partition filter, so
        # only that day's folder is read.
        rows = rows.where(F.col("dt") == day)
    return merge_hourly(rows).select(
        "window_start", "confort", "cluster_id", "revenue_eur"
    ).orderBy("window_start")
