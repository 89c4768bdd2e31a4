"""Brute-force expected answers in plain Python, row by row.

Each function restates one rule of the library with the standard ``json``
and ``math`` modules, so the Spark jobs can be compared with an independent
implementation on small tables read with pyarrow.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pyarrow.parquet as pq

MULTIPLIERS = {"standard": 1.0, "medium": 1.5, "hight": 2.0}


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct_by(items, key):
    seen, out = set(), []
    for it in items:
        k = key(it)
        if k not in seen:
            seen.add(k)
            out.append(it)
    return out


def _finite_number(x) -> bool:
    return (isinstance(x, (int, float)) and not isinstance(x, bool)
            and math.isfinite(x))


def _decode(value):
    """(kind, obj): kind is 'none', 'bad', 'empty' or 'value'."""
    if value is None:
        return "none", None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "bad", None
    if not obj:
        return "empty", obj
    return "value", obj


def classify(value) -> tuple[str, str | None]:
    kind, obj = _decode(value)
    if kind in ("none", "bad"):
        return "rejected", "malformed"
    if kind == "empty":
        return "skipped", None
    if not isinstance(obj, dict):
        return "rejected", "malformed"
    if "confort" not in obj or not (obj["confort"] is None
                                    or isinstance(obj["confort"], str)):
        return "rejected", "missing_confort"
    if not _finite_number(obj.get("prix_base_per_km")):
        return "rejected", "bad_price"
    for party in ("properties-client", "properties-driver"):
        p = obj.get(party)
        if not isinstance(p, dict) or not _finite_number(p.get("latitude")) \
                or not _finite_number(p.get("logitude")):
            return "rejected", "bad_party"
    return "accepted", None


def haversine(lat1, lon1, lat2, lon2) -> float:
    """Length of the chord between the two points on a unit sphere, turned into an arc of the earth's."""
    half = [math.sin(math.radians(end - start) / 2) for start, end in ((lat1, lat2), (lon1, lon2))]
    shrink = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(half[0] ** 2 + shrink * half[1] ** 2)))


def price(obj: dict) -> tuple[float, float]:
    c, d = obj["properties-client"], obj["properties-driver"]
    km = haversine(c["latitude"], c["logitude"], d["latitude"], d["logitude"])
    mult = MULTIPLIERS.get(obj["confort"], 1.0) if isinstance(obj["confort"], str) else 1.0
    cost = obj["prix_base_per_km"] * km * mult
    return round(km, 2), round(cost, 2)


def _num(x):
    return float(x) if _finite_number(x) else None


def _text(x):
    return x if isinstance(x, str) else None


def flatten(obj: dict) -> dict:
    def party(key, name_key):
        p = obj.get(key)
        p = p if isinstance(p, dict) else {}
        return _text(p.get(name_key)), {"lat": _num(p.get("latitude")),
                                        "lon": _num(p.get("logitude"))}
    cn, cl = party("properties-client", "nomclient")
    dn, dl = party("properties-driver", "nomDriver")
    return {"confort": _text(obj.get("confort")),
            "prix_base_per_km": _num(obj.get("prix_base_per_km")),
            "client_nom": cn, "driver_nom": dn,
            "distance_km": _num(obj.get("distance_km")),
            "travel_cost": _num(obj.get("travel_cost")),
            "client_location": cl, "driver_location": dl}


def deliverable(messages: list[dict]) -> dict:
    """(partition, offset) -> flat ride (without time) of every priced
    message that is delivered."""
    out = {}
    for m in distinct_by(messages, lambda m: (m["topic"], m["partition"], m["offset"])):
        kind, obj = _decode(m["value"])
        if kind == "value" and isinstance(obj, dict):
            out[(m["partition"], m["offset"])] = flatten(obj)
    return out


def _utc_time(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def lake_rides(lines: list[dict]) -> list[dict]:
    out = []
    for line in distinct_by(lines, lambda r: (r["object_name"], r["body"])):
        try:
            obj = json.loads(line["body"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue

        def loc(key):
            v = obj.get(key)
            v = v if isinstance(v, dict) else {}
            return {"lat": _num(v.get("lat")), "lon": _num(v.get("lon"))}
        ts = _utc_time(obj.get("agent_timestamp"))
        out.append({
            "object_name": line["object_name"],
            "confort": _text(obj.get("confort")),
            "prix_base_per_km": _num(obj.get("prix_base_per_km")),
            "client_nom": _text(obj.get("client_nom")),
            "driver_nom": _text(obj.get("driver_nom")),
            "distance_km": _num(obj.get("distance_km")),
            "travel_cost": _num(obj.get("travel_cost")),
            "agent_timestamp": ts,
            "client_location": loc("client_location"),
            "driver_location": loc("driver_location"),
            "dt": ts.date() if ts else None,
        })
    return out


def nearest_zone(lat, lon, centroids: list[dict]):
    if lat is None or lon is None:
        return None
    best = min(centroids, key=lambda c: ((c["lat"] - lat) ** 2 + (c["lon"] - lon) ** 2,
                                         c["cluster_id"]))
    return best["cluster_id"]


def money(values) -> float | None:
    vals = [Decimal(repr(v)) for v in values if v is not None]
    return float(sum(vals)) if vals else None


def group_totals(rides: list[dict], key) -> dict:
    groups: dict = {}
    for r in rides:
        groups.setdefault(key(r), []).append(r)
    return {k: (len(v), money(x["travel_cost"] for x in v)) for k, v in groups.items()}


def tile(lat, lon, z):
    if lat is None or lon is None or abs(lat) > 85.05112878 or not (-180 <= lon < 180):
        return None
    n = 2 ** z
    p = math.radians(lat)
    x = math.floor((lon + 180) / 360 * n)
    y = math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n)
    return max(0, min(x, n - 1)), max(0, min(y, n - 1))
