"""Rides released as open data, against a level-by-level restatement; names and places are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fareline.plans import jobs

SCHEMA = ("agent_timestamp timestamp, client_nom string, client_location struct<lat:double,lon:double>, "
          "confort string, distance_km double, travel_cost double")


def plain(rides, tiles, k, finest):
    """``tiles[i][zoom]`` is the tile of ride ``i``; moves whole tiles up until enough clients share one."""
    left, out = [i for i in range(len(rides)) if tiles[i]], []
    for zoom in range(finest, -1, -1):
        groups = defaultdict(list)
        for i in left:
            groups[rides[i][0].date(), *tiles[i][zoom]].append(i)
        left = []
        for (day, x, y), own in groups.items():
            if len({rides[i][1] for i in own} - {None}) >= k:
                out += [(day, zoom, x, y, *rides[i][3:]) for i in own]
            else:
                left += own
    return Counter(out)


def test_lake_rides_share_their_tile_and_day(spark, odd_dir):
    released = jobs.open_ride_data(spark, odd_dir)
    assert released.columns == ["day", "zoom", "x", "y", "confort", "distance_km", "travel_cost"]
    assert released.count() > 0 and released.groupBy("day", "zoom", "x", "y").count().where("count < 5").count() == 0
