"""Laws that hold between jobs, on the odd tables and at sf0.01."""

import pytest
from pyspark.sql import functions as F

from fareline.plans import jobs


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _total(df, col):
    return df.agg(F.sum(F.col(col).cast("decimal(38,9)"))).first()[0]


def test_outcomes_add_up_to_the_messages(spark, folder):
    counts = jobs.reject_reason_counts(spark, folder)
    messages = (spark.read.parquet(f"{folder}/ride_requests.parquet")
                .select("topic", "partition", "offset").distinct().count())
    assert counts.agg(F.sum("messages")).first()[0] == messages
    classified = jobs.classify_requests(spark, folder)
    assert classified.count() == messages
    by_status = {r.status: r.n for r in classified.groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert by_status.get("accepted", 0) == jobs.price_requests(spark, folder).count()
    assert by_status.get("rejected", 0) == jobs.quarantine_rejects(spark, folder).count()


def test_revenue_rollups_share_one_total(spark, folder):
    totals = {_total(getattr(jobs, job)(spark, folder), "revenue_eur")
              for job in ("revenue_by_comfort", "revenue_by_cluster",
                          "revenue_by_cluster_comfort")}
    assert len(totals) == 1
    rides = jobs.lake_rides(spark, folder)
    timed = rides.where(F.col("agent_timestamp").isNotNull())
    assert _total(jobs.revenue_by_cluster_hour(spark, folder), "revenue_eur") == _total(timed, "travel_cost")
    assert _total(jobs.daily_revenue_by_cluster_comfort(spark, folder), "revenue_eur") == _total(timed, "travel_cost")


def test_merge_keeps_the_total(spark, folder):
    stored = spark.read.parquet(f"{folder}/hourly_revenue.parquet")
    assert _total(jobs.hourly_revenue_merge(spark, folder), "revenue_eur") == _total(stored, "revenue_eur")
