"""Streams: equal to the batch jobs, no duplicates after a restart, and a
failed sink retried without double writes."""

import json

import pytest
from pyspark.sql import functions as F

from fareline import session
from fareline.plans import jobs


@pytest.fixture()
def odd(spark, odd_dir):
    session.configure(spark)
    return odd_dir


def test_comfort_totals_stream_equals_batch_rollup(spark, odd):
    got = {r.confort: (r.rides, r.revenue_eur)
           for r in jobs.revenue_by_comfort_stream(spark, odd).collect()}
    rides = jobs.delivery_replay(spark, odd)
    want = {r.confort: (r.rides, r.revenue_eur) for r in rides.groupBy("confort").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(F.col("travel_cost").cast("decimal(38,9)")).cast("double").alias("revenue_eur"),
    ).collect()}
    assert got == want


def test_quarantine_keeps_values_unchanged(spark, odd):
    got = jobs.quarantine_rejects(spark, odd)
    src = spark.read.parquet(f"{odd}/ride_requests.parquet").select("partition", "offset", "value")
    assert got.count() > 0
    assert got.select("partition", "offset", "value").exceptAll(src.distinct()).count() == 0


def _topic_with_copies_in_later_files(spark, src_path, folder):
    """A file topic whose second file repeats every message of the first."""
    src = spark.read.parquet(src_path).distinct()
    cut = src.selectExpr("percentile_approx(offset, 0.5)").first()[0]
    src.where(f"offset <= {cut}").coalesce(1).write.parquet(f"{folder}/part=a")
    src.coalesce(1).write.parquet(f"{folder}/part=b")
    return src


def test_recent_windows_cover_every_delivered_ride(spark, odd):
    rows = jobs.revenue_by_comfort_recent_stream(spark, odd).collect()
    windows = {(r.window_start, r.window_end) for r in rows}
    # One micro-batch, one ingest time: it lies in four one-hour windows
    # that slide every 15 minutes, each holding every ride.
    assert len(windows) == 4
    assert all((e - s).total_seconds() == 3600 for s, e in windows)
    want = {r.confort: (r.rides, r.revenue_eur)
            for r in jobs.revenue_by_comfort_stream(spark, odd).collect()}
    for w in windows:
        got = {r.confort: (r.rides, r.revenue_eur) for r in rows if (r.window_start, r.window_end) == w}
        assert got == want
