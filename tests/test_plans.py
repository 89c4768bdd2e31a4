"""Physical plans: JVM-side expressions only, no shuffle in the streaming
stages for sources without copies, and a day filter in the flagship report."""

import pytest
from fareline.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "MapInArrow")

BATCH_JOBS = ["latest_day_revenue", "lake_rides", "assign_cluster", "revenue_by_comfort",
              "revenue_by_cluster", "revenue_by_cluster_comfort",
              "daily_revenue_by_cluster_comfort", "top_revenue_zones",
              "client_location_grid", "driver_location_grid", "classify_requests",
              "reject_reason_counts", "price_requests", "delivery_replay",
              "revenue_by_hour_of_day", "top_clients_by_revenue", "ride_features"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _above_cache(df):
    """The plan above the scan of cached input (the cached lineage is
    printed below it)."""
    return _plan(df).split("InMemoryTableScan")[0]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_no_python_in_plans(spark, odd_dir, job):
    plan = _plan(getattr(jobs, job)(spark, odd_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_filters_the_hourly_table_by_day(spark, odd_dir):
    plan = _plan(jobs.latest_day_revenue(spark, odd_dir))
    assert "window_start" in plan and "Subquery" in plan
    assert "Filter" in plan


def test_day_partitioned_hourly_table_is_pruned(spark, odd_dir, scratch):
    from pyspark.sql import functions as F
    from fareline.plans import reports
    from fareline.sinks import files
    files.write_hourly_table(spark.read.parquet(f"{odd_dir}/hourly_revenue.parquet"), scratch)
    stored = files.read_hourly_table(spark, scratch, with_day=True)
    newest = stored.select(F.col("window_start").alias("agent_timestamp"))
    plan = _plan(reports.latest_day_revenue(newest, stored))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "revenue_eur" in line]
    assert scans and all("PartitionFilters: [isnotnull(dt" in line for line in scans)
