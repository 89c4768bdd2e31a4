"""Validation, pricing and flattening against the plain-Python oracle."""

import json
import math

import pytest
from pyspark.sql import functions as F

from fareline import session
from fareline.operators import requests
from fareline.sources import topic
from tests import oracle


def _decoded(spark, path):
    session.configure(spark)
    return requests.decode_requests(topic.read_topic(spark, path)).dropDuplicates(
        topic.MESSAGE_ID)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_classify_matches_oracle(spark, data_root, folder):
    path = f"{data_root}/{folder}/ride_requests.parquet"
    got = {(r.partition, r.offset): (r.status, r.reason)
           for r in _decoded(spark, path).select("partition", "offset", "status", "reason").collect()}
    msgs = oracle.distinct_by(oracle.rows(path), lambda m: (m["topic"], m["partition"], m["offset"]))
    want = {(m["partition"], m["offset"]): oracle.classify(m["value"]) for m in msgs}
    assert len(got) == len(want)
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, list(diff.items())[:10]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_prices_match_oracle(spark, data_root, folder):
    path = f"{data_root}/{folder}/ride_requests.parquet"
    accepted = _decoded(spark, path).where(F.col("status") == "accepted")
    got = {(r.partition, r.offset): (r.distance_km, r.travel_cost)
           for r in requests.price(accepted).collect()}
    want = {}
    for m in oracle.distinct_by(oracle.rows(path), lambda m: (m["topic"], m["partition"], m["offset"])):
        if oracle.classify(m["value"])[0] == "accepted":
            want[(m["partition"], m["offset"])] = oracle.price(json.loads(bytes(m["value"])))
    assert got.keys() == want.keys()
    bad = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not bad, list(bad.items())[:10]


def test_priced_message_keeps_every_key(spark, odd_dir):
    path = f"{odd_dir}/ride_requests.parquet"
    accepted = _decoded(spark, path).where(F.col("status") == "accepted")
    priced = requests.price(accepted)
    rows = priced.select("partition", "offset", "value", "distance_km", "travel_cost",
                         requests.priced_message(priced).alias("message")).collect()
    for r in rows:
        original = json.loads(bytes(r.value))
        message = json.loads(r.message)
        assert set(message) == set(original) | {"distance_km", "travel_cost"}
        assert message["distance_km"] == r.distance_km
        assert message["travel_cost"] == r.travel_cost
        for k, v in original.items():
            if k not in ("distance_km", "travel_cost"):
                assert message[k] == v


# Hand-made requests (invented for the test) covering each outcome.
TEMPLATE = {"confort": "standard", "prix_base_per_km": 2,
            "properties-client": {"logitude": 2.3522, "latitude": 48.8566,
                                  "nomclient": "CLIENT_A", "telephoneClient": "0000000001"},
            "properties-driver": {"logitude": 3.7038, "latitude": 40.4168,
                                  "nomDriver": "DRIVER_A", "telephoneDriver": "0000000002"}}


def _variant(**changes):
    obj = json.loads(json.dumps(TEMPLATE))
    for k, v in changes.items():
        if v is KeyError:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj).encode()


CASES = [
    (_variant(), ("accepted", None)),
    (_variant(confort="high"), ("accepted", None)),
    (_variant(confort=None), ("accepted", None)),
    (_variant(confort=KeyError), ("rejected", "missing_confort")),
    (_variant(confort=5), ("rejected", "missing_confort")),
    (_variant(prix_base_per_km="2"), ("rejected", "bad_price")),
    (_variant(prix_base_per_km=None), ("rejected", "bad_price")),
    (_variant(prix_base_per_km=-2), ("accepted", None)),
    (_variant(**{"properties-driver": None}), ("rejected", "bad_party")),
    (_variant(**{"properties-driver": [1, 2]}), ("rejected", "bad_party")),
    (b'{"confort": "medium", "prix_base_per_km": 2, "properties-client": {"latitude": NaN, "logitude": 1}, "properties-driver": {"latitude": 1, "logitude": 1}}', ("rejected", "bad_party")),
    (b'{"confort": "medium", "prix_base_per_km": Infinity, "properties-client": {"latitude": 1, "logitude": 1}, "properties-driver": {"latitude": 1, "logitude": 1}}', ("rejected", "bad_price")),
    (b'{"confort": "medium", "prix_base_per_km": 2, "properties-client": {"latitude": 1, "longitude": 1}, "properties-driver": {"latitude": 1, "logitude": 1}}', ("rejected", "bad_party")),
    (b"{}", ("skipped", None)), (b" [ ] ", ("skipped", None)), (b"null", ("skipped", None)),
    (b"0", ("skipped", None)), (b"0.0", ("skipped", None)), (b"false", ("skipped", None)),
    (b'""', ("skipped", None)), (b"\n{ }\t", ("skipped", None)),
    (b"true", ("rejected", "malformed")), (b"[1]", ("rejected", "malformed")),
    (b'{"confort": "stand', ("rejected", "malformed")), (b"", ("rejected", "malformed")),
    (None, ("rejected", "malformed")), (b"\xff\xfe{}", ("rejected", "malformed")),
    (b"{'confort': 'standard'}", ("rejected", "malformed")),
    (_variant() + b" junk", ("rejected", "malformed")),
    (_variant() + b"}", ("rejected", "malformed")),
    (_variant() + b" " + _variant(), ("rejected", "malformed")),
    (_variant() + b", {}", ("rejected", "malformed")),
    (b'{"a": 1, "a": 2, "confort": "x", "prix_base_per_km": 1, "properties-client": {"latitude": 1, "logitude": 1}, "properties-driver": {"latitude": 1, "logitude": 1}}', ("accepted", None)),
]


def test_handmade_outcomes(spark):
    session.configure(spark)
    df = spark.createDataFrame(
        [(None if v is None else bytearray(v), "source", 0, i) for i, (v, _) in enumerate(CASES)],
        "value binary, topic string, partition int, offset bigint")
    got = {r.offset: (r.status, r.reason) for r in requests.decode_requests(df).collect()}
    for i, (value, want) in enumerate(CASES):
        assert got[i] == want, (value, got[i], want)
        assert oracle.classify(value) == want, value


# Golden fares at base price 2: (client lat, lon, driver lat, lon, km, costs).
GOLDEN = [
    (48.8566, 2.3522, 40.4168, 3.7038, 944.49, (1888.99, 2833.48, 3777.97)),
    (48.8566, 2.3522, 40.4168, -3.7038, 1052.89, (2105.78, 3158.68, 4211.57)),
    (48.8566, 2.3522, 48.8666, 2.3622, 1.33, (2.66, 3.99, 5.32)),
    (10, 10, 10, 10, 0.0, (0.0, 0.0, 0.0)),
    (0, 0, 0, 1, 111.19, (222.39, 333.58, 444.78)),
    (0, 179.5, 0, -179.5, 111.19, (222.39, 333.58, 444.78)),
    (0, 0, 0, 180, 20015.09, (40030.17, 60045.26, 80060.35)),
    (0.08, 0, -0.08, 180, 20015.09, (40030.17, 60045.26, 80060.35)),
]


def test_golden_fares(spark):
    session.configure(spark)
    rows = [(float(a), float(b), float(c), float(d), cls, 2.0)
            for a, b, c, d, _, _ in GOLDEN for cls in ("standard", "medium", "hight")]
    df = spark.createDataFrame(rows, "client_lat double, client_lon double, driver_lat double, "
                                     "driver_lon double, confort string, prix_base_per_km double")
    got = requests.price(df).collect()
    for i, (*_, km, costs) in enumerate(GOLDEN):
        for j in range(3):
            r = got[3 * i + j]
            assert r.distance_km == km and r.travel_cost == costs[j], (r, km, costs[j])


def test_round_cents_ties(spark):
    from fareline.functions.fares import round_cents
    vals = [0.125, 0.375, 0.285, 1.005, 2.665, 2.675, -2.675, 1234567.125]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_cents(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in vals]
    assert got[:6] == [0.12, 0.38, 0.28, 1.0, 2.67, 2.67]
    many = [i / 1000 for i in range(0, 20000, 7)]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in many], "x double")
           .select(round_cents(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in many]


def test_outcomes_by_hour(spark, odd_dir):
    import datetime as dt
    from fareline.plans import jobs
    path = f"{odd_dir}/ride_requests.parquet"
    msgs = oracle.distinct_by(oracle.rows(path), lambda m: (m["topic"], m["partition"], m["offset"]))
    want = {}
    for m in msgs:
        h = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
        c = want.setdefault(h, {"messages": 0, "accepted": 0, "skipped": 0, "rejected": 0})
        c["messages"] += 1
        c[oracle.classify(m["value"])[0]] += 1
    got = {r.hour: r for r in jobs.request_outcomes_by_hour(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for h, c in want.items():
        r = got[h]
        assert (r.messages, r.accepted, r.skipped, r.rejected) == tuple(c.values())
        assert abs(r.rejected_share - c["rejected"] / c["messages"]) < 1e-12
