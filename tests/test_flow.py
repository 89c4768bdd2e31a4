"""Runs that continue from the last one, capped triggers and the message ledger."""

import random
import threading

import pytest
from pyspark.sql import functions as F

from fareline import session
from fareline.operators import revenue
from fareline.plans import jobs


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def growing(spark, odd_dir, scratch):
    """A table folder with half of the requests; calling it adds the others."""
    session.configure(spark)
    source = spark.read.parquet(f"{odd_dir}/ride_requests.parquet")
    half = source.agg(F.percentile_approx("offset", 0.5)).first()[0]
    topic = f"{scratch}/ride_requests.parquet"
    source.where(F.col("offset") <= half).write.parquet(topic)
    spark.read.parquet(f"{odd_dir}/zone_centroids.parquet").write.parquet(f"{scratch}/zone_centroids.parquet")
    return lambda: source.where(F.col("offset") > half).write.mode("append").parquet(topic)


def test_flow_runs_continue_and_cover_every_accepted_request(spark, growing, scratch):
    state = f"{scratch}/state"

    def accepted():
        return jobs.price_requests(spark, scratch).count()

    first = jobs.ride_flow_run(spark, scratch, state)
    before = rows(first)
    assert first.agg(F.sum("rides")).first()[0] == accepted()
    # Nothing new: nothing changes.
    assert rows(jobs.ride_flow_run(spark, scratch, state)) == before
    growing()
    after = jobs.ride_flow_run(spark, scratch, state)
    assert after.agg(F.sum("rides")).first()[0] == accepted()
    # The same figures as pricing and flattening in one batch.
    zones = spark.read.parquet(f"{scratch}/zone_centroids.parquet")
    batch = revenue.revenue_by_cluster_comfort(revenue.assign_zone(jobs.request_to_lake(spark, scratch), zones))
    assert rows(after) == rows(batch) != before
    index = spark.read.schema("doc_id string").json(f"{state}/delivery/index")
    assert index.where("doc_id is not null").distinct().count() == accepted()
    rejected = spark.read.parquet(f"{state}/pricing/quarantine")
    assert rejected.count() == jobs.quarantine_rejects(spark, scratch).count()


def test_capped_runs_give_the_same_rides(spark, odd_dir, scratch):
    capped = jobs.delivery_available_now(spark, odd_dir, f"{scratch}/capped", max_records=400)
    assert rows(capped.drop("agent_timestamp")) == rows(jobs.delivery_replay(spark, odd_dir).drop("agent_timestamp"))
