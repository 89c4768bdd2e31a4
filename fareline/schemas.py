"""Record shapes of the ride data.

The field spellings ``confort``, ``logitude`` and the class ``hight`` are the
wire format of the request producer and are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Rows of a message topic, as Spark's Kafka source returns them.  File copies
# of a topic use the same columns.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Keys of a request message and of the two parties inside it.
CLASS_KEY = "confort"
PRICE_KEY = "prix_base_per_km"
CLIENT_KEY = "properties-client"
DRIVER_KEY = "properties-driver"
CLIENT_NAME_KEY = "nomclient"
DRIVER_NAME_KEY = "nomDriver"
LAT_KEY = "latitude"
LON_KEY = "logitude"
DISTANCE_KEY = "distance_km"
COST_KEY = "travel_cost"

LOCATION_TYPE = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# A flat ride: what the search index and the JSON lake receive.
FLAT_RIDE_FIELDS = [
    "confort", "prix_base_per_km", "client_nom", "driver_nom", "distance_km",
    "travel_cost", "agent_timestamp", "client_location", "driver_location",
]

FLAT_RIDE_SCHEMA = T.StructType([
    T.StructField("confort", T.StringType()),
    T.StructField("prix_base_per_km", T.DoubleType()),
    T.StructField("client_nom", T.StringType()),
    T.StructField("driver_nom", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("travel_cost", T.DoubleType()),
    T.StructField("agent_timestamp", T.TimestampType()),
    T.StructField("client_location", LOCATION_TYPE),
    T.StructField("driver_location", LOCATION_TYPE),
])

# Lake rides: the flat ride plus the object it was archived in and its day.
LAKE_RIDE_SCHEMA = T.StructType(
    [T.StructField("object_name", T.StringType())]
    + list(FLAT_RIDE_SCHEMA.fields)
    + [T.StructField("dt", T.DateType())]
)

# Stored hourly revenue per zone and comfort class.
HOURLY_REVENUE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("confort", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("revenue_eur", T.DoubleType()),
])

# Index name of the search index that receives flat rides.
SEARCH_INDEX = "taxi_rides"
