"""Seeded fuzzing of request validation and pricing against the oracle.

The payloads are made up for the test: a request template mutated at random
(wrong JSON types, missing or renamed keys, NaN and infinities, odd white
space, truncation, invalid bytes, arrays and scalars).
"""

import json
import math
import random

from pyspark.sql import functions as F

from fareline import session
from fareline.operators import requests
from tests import oracle

TEMPLATE = {"confort": "standard", "prix_base_per_km": 2,
            "properties-client": {"logitude": 2.35, "latitude": 48.85, "nomclient": "A"},
            "properties-driver": {"logitude": 3.70, "latitude": 40.41, "nomDriver": "B"}}

ODD_VALUES = [None, "", "2", "standard", "hight", "high", " medium", 0, -2, 2.5, 1e308,
              float("nan"), float("inf"), -float("inf"), True, False, [], [1], {}, {"a": 1}]


def _mutate(rnd: random.Random) -> bytes | None:
    obj = json.loads(json.dumps(TEMPLATE))
    for _ in range(rnd.randint(0, 3)):
        target = obj if rnd.random() < 0.5 else obj[rnd.choice(["properties-client", "properties-driver"])] \
            if isinstance(obj.get("properties-client"), dict) and isinstance(obj.get("properties-driver"), dict) else obj
        if not isinstance(target, dict) or not target:
            continue
        key = rnd.choice(sorted(target))
        action = rnd.random()
        if action < 0.3:
            target.pop(key)
        elif action < 0.8:
            target[key] = rnd.choice(ODD_VALUES)
        else:
            target[key + rnd.choice(["", "x"]) if key != "logitude" else "longitude"] = target.pop(key)
    text = json.dumps(obj, allow_nan=True)
    shape = rnd.random()
    if shape < 0.05:
        text = text[: rnd.randint(0, len(text))]
    elif shape < 0.08:
        text = rnd.choice(["null", "0", "0.0", "false", '""', "[]", "{}", " { } ", "[1]", "true", "7"])
    elif shape < 0.10:
        text = f"[{text}]"
    elif shape < 0.14:
        text = rnd.choice([" ", "\n", "\t"]) + text + rnd.choice(["", " ", "\r\n"])
    if shape > 0.99:
        return None
    data = text.encode()
    if 0.97 < shape <= 0.99:
        data = b"\xff" + data
    return data


def test_fuzzed_requests_match_oracle(spark):
    session.configure(spark)
    rnd = random.Random(20250310)
    payloads = [_mutate(rnd) for _ in range(3000)]
    df = spark.createDataFrame(
        [(None if p is None else bytearray(p), "source", 0, i) for i, p in enumerate(payloads)],
        "value binary, topic string, partition int, offset bigint")
    decoded = requests.decode_requests(df)
    got = {r.offset: r for r in requests.price(decoded).select(
        "offset", "status", "reason", "distance_km", "travel_cost").collect()}
    outcomes = set()
    for i, p in enumerate(payloads):
        want = oracle.classify(p)
        outcomes.add(want)
        assert (got[i].status, got[i].reason) == want, (p, got[i])
        if want[0] == "accepted":
            km, cost = oracle.price(json.loads(p))
            assert got[i].distance_km == km
            assert got[i].travel_cost == cost or (math.isinf(cost) and got[i].travel_cost == cost)
    assert len(outcomes) == 6
