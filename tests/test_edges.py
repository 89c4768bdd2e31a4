"""Inputs at the edges: odd time texts, extreme amounts, many zones, empty tables."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.fares import money_sum
from fareline.functions.json_values import decode_single, is_object_document
from fareline.functions.timefmt import iso_utc_text, parse_utc_text
from fareline.plans import jobs
from fareline.sinks import files
from fareline.sources import lake


def test_times_need_a_date_and_a_time_of_day(spark):
    texts = ["2025-03-04T08:15:07.179575", "12:00:00", "2025", "2025-03-04", "noon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_utc_text(F.col("t")).alias("t")).collect()
    assert [r.t for r in rows] == [dt.datetime(2025, 3, 4, 8, 15, 7, 179575)] + [None] * 5


def test_times_before_1970_keep_their_fraction(spark):
    row = spark.sql("select timestamp'1969-12-31 23:59:59.5' t").select(iso_utc_text(F.col("t")).alias("t")).first()
    assert row.t == "1969-12-31T23:59:59.500000"


def test_extreme_amounts_are_added(spark):
    total = lambda *amounts: spark.createDataFrame([(a,) for a in amounts], "x double").select(money_sum(F.col("x")).alias("x")).first().x
    assert total(1e30, 1.5) == pytest.approx(1e30) and total(1e-10, 1e-10) == pytest.approx(2e-10)
    assert total(0.1, 0.2) == 0.3 and total(None) is None and total(0.0) == 0.0


def test_only_the_columns_asked_for_are_shuffled(spark):
    lines = spark.createDataFrame([("rides/20250304T081507.json", json.dumps({"confort": "medium", "travel_cost": 3.5}))], "object_name string, body string")
    rides = lake.lake_rides(lines, columns=["confort", "travel_cost"])
    shuffled = next(line for line in rides._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate" in line)
    assert "travel_cost" in shuffled and "client_nom" not in shuffled
    assert [tuple(r) for r in rides.collect()] == [("medium", 3.5)]


@pytest.mark.parametrize("job", ["pricing_available_now", "raw_priced_archive", "warehouse_stream_append", "stream_assign_cluster",
                                 "warehouse_backfill_from_lake", "revenue_by_cluster_hour_stream", "revenue_by_comfort_stream", "latest_day_revenue",
                                 "delivery_available_now", "ride_flow_run", "undelivered_rides", "lake_distinct_rides", "hourly_revenue_reconcile",
                                 "fare_audit", "search_index_bulk_post", "kmeans_fit", "kmeans_cost_by_k", "revenue_by_learned_zone",
                                 "stream_assign_learned_zone", "trip_segments"])
def test_empty_tables_give_empty_results(spark, odd_dir, scratch, job):
    for name in ("ride_requests", "priced_rides", "ride_lake", "hourly_revenue"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(0).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    shutil.copy(os.path.join(odd_dir, "zone_centroids.parquet"), scratch)
    found = getattr(jobs, job)(spark, scratch)
    assert found.columns and found.count() == 0


def test_a_text_that_ends_its_own_wrapping_is_malformed(spark):
    texts = ['{"a": 1}] [{"b": 2}', '{"a": 1}] {"b": 2} [{}', '{"a": "x] [y", "b": [[1], [2]]}', '{"a": "] z"}', '{"a": [1] }']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_object_document(F.col("t")), decode_single(F.col("t"), T.VariantType()).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(False, False)] * 2 + [(True, True)] * 3


@pytest.mark.parametrize("job", ["revenue_by_comfort_stream", "revenue_by_comfort_recent_stream"])
def test_live_totals_take_huge_amounts(spark, scratch, job):
    # Made-up rides, one with an absurd price.
    rides = [{"confort": "medium", "travel_cost": cost} for cost in (1e30, 2.5, None)] + [{"confort": "hight", "travel_cost": 0.1}] * 3
    messages = spark.createDataFrame([(json.dumps(r).encode(), i) for i, r in enumerate(rides)], "value binary, offset long")
    messages.selectExpr("cast(null as binary) key", "value", "'result' topic", "0 partition", "offset", "current_timestamp() timestamp", "0 timestampType").repartition(3).write.parquet(f"{scratch}/priced_rides.parquet")
    found = getattr(jobs, job)(spark, scratch).select("confort", "rides", "revenue_eur").distinct().collect()
    assert {r.confort: (r.rides, r.revenue_eur) for r in found} == {"medium": (3, 1e30), "hight": (3, 0.3)}


def test_a_failed_write_leaves_the_stored_table(spark, odd_dir, scratch):
    stored = spark.read.parquet(f"{odd_dir}/hourly_revenue.parquet")
    files.write_hourly_table(stored, scratch)
    broken = stored.withColumn("revenue_eur", F.when(F.col("cluster_id") == 3, F.raise_error(F.lit("disk full"))).otherwise(F.col("revenue_eur")))
    with pytest.raises(Exception, match="disk full"):
        files.write_hourly_table(broken, scratch)
    assert files.read_hourly_table(spark, scratch).count() == stored.count()
    files.replace_hourly_table(spark, scratch)
    assert files.read_hourly_table(spark, scratch).count() == stored.select("window_start", "confort", "cluster_id").distinct().count()
