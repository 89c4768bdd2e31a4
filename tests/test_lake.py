"""Lake reading, zones and revenue reports against the plain-Python oracle."""

import datetime as dt

import pytest

from fareline.plans import jobs
from tests import oracle


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lake_case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rides = oracle.lake_rides(oracle.rows(f"{folder}/ride_lake.parquet"))
    cents = oracle.rows(f"{folder}/zone_centroids.parquet")
    for r in rides:
        r["cluster_id"] = oracle.nearest_zone(r["client_location"]["lat"],
                                              r["client_location"]["lon"], cents)
    return folder, rides


def test_lake_rides(spark, lake_case):
    folder, want = lake_case
    got = [r.asDict(recursive=True) for r in jobs.lake_rides(spark, folder).collect()]
    key = lambda r: (r["object_name"], str(r["agent_timestamp"]), str(r["client_nom"]), str(r["travel_cost"]))
    want = sorted(({k: v for k, v in r.items() if k != "cluster_id"} for r in want), key=key)
    assert sorted(got, key=key) == want


def test_assign_cluster(spark, lake_case):
    folder, want = lake_case
    got = sorted((r.object_name, str(r.agent_timestamp), r.cluster_id)
                 for r in jobs.assign_cluster(spark, folder).collect())
    assert got == sorted((r["object_name"], str(r["agent_timestamp"]), r["cluster_id"]) for r in want)


@pytest.mark.parametrize("job,key", [
    ("revenue_by_comfort", lambda r: (r["confort"],)),
    ("revenue_by_cluster", lambda r: (r["cluster_id"],)),
    ("revenue_by_cluster_comfort", lambda r: (r["cluster_id"], r["confort"])),
])
def test_revenue_rollups(spark, lake_case, job, key):
    folder, rides = lake_case
    want = oracle.group_totals(rides, key)
    rows = getattr(jobs, job)(spark, folder).collect()
    cols = {"revenue_by_comfort": ["confort"], "revenue_by_cluster": ["cluster_id"],
            "revenue_by_cluster_comfort": ["cluster_id", "confort"]}[job]
    got = {tuple(r[c] for c in cols): (r.rides, r.revenue_eur) for r in rows}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and _approx(got[k][1], want[k][1]), (k, got[k], want[k])
    total = oracle.money(r["travel_cost"] for r in rides)
    assert _approx(sum(v[1] or 0 for v in got.values()), total)


def test_daily_and_hourly(spark, lake_case):
    folder, rides = lake_case
    timed = [r for r in rides if r["agent_timestamp"] is not None]
    want_day = oracle.group_totals(timed, lambda r: (r["agent_timestamp"].date(), r["cluster_id"], r["confort"]))
    got_day = {(r.day, r.cluster_id, r.confort): (r.rides, r.revenue_eur)
               for r in jobs.daily_revenue_by_cluster_comfort(spark, folder).collect()}
    assert got_day.keys() == want_day.keys()
    assert all(got_day[k][0] == want_day[k][0] and _approx(got_day[k][1], want_day[k][1]) for k in want_day)
    hour = lambda r: r["agent_timestamp"].replace(minute=0, second=0, microsecond=0)
    want_h = oracle.group_totals(timed, lambda r: (hour(r), r["confort"], r["cluster_id"]))
    got_h = {(r.window_start, r.confort, r.cluster_id): r.revenue_eur
             for r in jobs.revenue_by_cluster_hour(spark, folder).collect()}
    assert got_h.keys() == want_h.keys()
    assert all(_approx(got_h[k], want_h[k][1]) for k in want_h)
    # The end-to-end latest-day report is that table on the newest day.
    day = max(r["agent_timestamp"] for r in timed).date()
    rows = jobs.latest_day_revenue_from_lake(spark, folder).collect()
    assert {(r.window_start, r.confort, r.cluster_id): r.revenue_eur for r in rows} == \
        {k: v for k, v in got_h.items() if k[0].date() == day}
    assert [r.window_start for r in rows] == sorted(r.window_start for r in rows)


def test_latest_day_revenue(spark, lake_case):
    folder, rides = lake_case
    day = max(r["agent_timestamp"] for r in rides if r["agent_timestamp"]).date()
    hourly = oracle.rows(f"{folder}/hourly_revenue.parquet")
    groups = {}
    for h in hourly:
        ws = h["window_start"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        if ws.date() == day:
            groups.setdefault((ws, h["confort"], h["cluster_id"]), []).append(h["revenue_eur"])
    want = {k: oracle.money(v) for k, v in groups.items()}
    rows = jobs.latest_day_revenue(spark, folder).collect()
    got = {(r.window_start, r.confort, r.cluster_id): r.revenue_eur for r in rows}
    assert got.keys() == want.keys() and all(_approx(got[k], want[k]) for k in want)
    assert [r.window_start for r in rows] == sorted(r.window_start for r in rows)


def test_hourly_merge(spark, lake_case):
    folder, _ = lake_case
    groups = {}
    for h in oracle.rows(f"{folder}/hourly_revenue.parquet"):
        ws = h["window_start"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        groups.setdefault((ws, h["confort"], h["cluster_id"]), []).append(h["revenue_eur"])
    got = {(r.window_start, r.confort, r.cluster_id): r.revenue_eur
           for r in jobs.hourly_revenue_merge(spark, folder).collect()}
    assert got.keys() == groups.keys()
    assert all(_approx(got[k], oracle.money(v)) for k, v in groups.items())


@pytest.mark.parametrize("party", ["client", "driver"])
def test_location_grid(spark, lake_case, party):
    folder, rides = lake_case
    want = {}
    for r in rides:
        t = oracle.tile(r[f"{party}_location"]["lat"], r[f"{party}_location"]["lon"], 12)
        if t:
            want[t] = want.get(t, 0) + 1
    job = jobs.client_location_grid if party == "client" else jobs.driver_location_grid
    got = {(r.x, r.y): r.rides for r in job(spark, folder).collect()}
    assert got == want


def test_top_zones(spark, lake_case):
    folder, rides = lake_case
    totals = oracle.group_totals([r for r in rides if r["cluster_id"] is not None],
                                 lambda r: r["cluster_id"])
    order = sorted(totals.items(), key=lambda kv: (kv[1][1] is None, -(kv[1][1] or 0), kv[0]))
    got = [(r.rank, r.cluster_id, r.rides) for r in jobs.top_revenue_zones(spark, folder).collect()]
    assert sorted(got) == [(i + 1, k, v[0]) for i, (k, v) in enumerate(order[:3])]


def test_relayout_and_backfill_round_trip(spark, lake_case):
    folder, _ = lake_case
    base = sorted(map(str, jobs.lake_rides(spark, folder).collect()))
    assert sorted(map(str, jobs.lake_relayout_by_day(spark, folder).collect())) == base
    assert sorted(map(str, jobs.warehouse_backfill_from_lake(spark, folder).collect())) == base


def test_lake_outputs_have_the_lake_ride_schema(spark, odd_dir):
    from fareline.schemas import LAKE_RIDE_SCHEMA
    want = [(f.name, f.dataType) for f in LAKE_RIDE_SCHEMA]
    for job in (jobs.lake_rides, jobs.lake_relayout_by_day, jobs.warehouse_backfill_from_lake):
        assert [(f.name, f.dataType) for f in job(spark, odd_dir).schema] == want, job.__name__
