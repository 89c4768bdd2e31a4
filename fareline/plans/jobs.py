"""Runnable jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as Parquet (``<name>.parquet``):

* ``ride_requests`` and ``priced_rides``: the request and priced topics, with
  the columns of Spark's Kafka source;
* ``ride_lake``: the JSON lake of flat rides (``object_name``, ``body``);
* ``hourly_revenue``: the stored hourly revenue table;
* ``zone_centroids``: the fixed zone model (``cluster_id``, ``lat``, ``lon``).

Jobs that write tables or run streams write under a new folder in the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.  Every job reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import session
from fareline.functions.timefmt import archive_object_name
from fareline.functions.zones import zone_grid
from fareline.operators import archive, clustering, flatten, release, requests, revenue
from fareline.plans import reports
from fareline.schemas import SEARCH_INDEX
from fareline.sinks import files, search_index
from fareline.sinks.tables import read_stored
from fareline.sources import lake, topic
from fareline.streaming import delivery, flow, pricing, rollups, runner, tables


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _start(spark: SparkSession) -> None:
    session.configure(spark)


def _lake_rides(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Lake rides; a job names the columns it needs, so no others are shuffled."""
    return lake.lake_rides(lake.read_lake_lines(spark, _table(tables_dir, "ride_lake")),
                           columns=list(columns) or None)


def _zoned_lake(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    centroids = spark.read.parquet(_table(tables_dir, "zone_centroids"))
    return revenue.assign_zone(_lake_rides(spark, tables_dir, *columns), centroids)


def _decoded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded request messages, copies included.

    Copies of a message share topic, partition and offset and are equal
    rows, so each job removes them with ``distinct`` over the columns it
    outputs (which include the message id): a hash aggregate that drops
    copies before the shuffle and shuffles only those columns.
    """
    messages = topic.spread(topic.read_topic(spark, _table(tables_dir, "ride_requests")))
    return requests.decode_requests(messages)


def _decoded_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = topic.spread(topic.read_topic(spark, _table(tables_dir, "priced_rides")))
    return flatten.decode_priced(messages)


# --- the JSON lake ----------------------------------------------------------

def lake_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rides with the flat-ride schema; unreadable lines are written to
    a quarantine table."""
    _start(spark)
    lines = lake.read_lake_lines(spark, _table(tables_dir, "ride_lake"))
    files.write_quarantine(lake.lake_quarantine(lines),
                           session.run_dir(spark, "lake-quarantine"))
    return lake.lake_rides(lines)


def assign_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake ride with its client position and the zone nearest to it."""
    _start(spark)
    return _zoned_lake(spark, tables_dir).select(
        "object_name", "agent_timestamp", "confort", "travel_cost",
        F.col("client_location.lat").alias("client_lat"),
        F.col("client_location.lon").alias("client_lon"), "cluster_id")


def revenue_by_comfort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figure: rides and revenue per comfort class over the whole lake."""
    _start(spark)
    return revenue.revenue_by_comfort(_lake_rides(spark, tables_dir, "confort", "travel_cost"))


def revenue_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and revenue per zone, to find high-value zones."""
    _start(spark)
    return revenue.revenue_by_cluster(_zoned_lake(spark, tables_dir, "travel_cost", "client_location"))


def revenue_by_cluster_comfort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and revenue per zone and comfort class."""
    _start(spark)
    return revenue.revenue_by_cluster_comfort(_zoned_lake(spark, tables_dir, "confort", "travel_cost", "client_location"))


def daily_revenue_by_cluster_comfort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and revenue per UTC day, zone and comfort class, for trends."""
    _start(spark)
    return revenue.daily_revenue_by_cluster_comfort(_zoned_lake(spark, tables_dir, "dt", "agent_timestamp", "confort", "travel_cost", "client_location"))


def top_revenue_zones(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` zones with the highest revenue over the lake."""
    _start(spark)
    return revenue.top_zones(
        revenue.revenue_by_cluster(_zoned_lake(spark, tables_dir, "travel_cost", "client_location")), k)


def revenue_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand profile: rides and revenue per UTC hour of the day and class."""
    _start(spark)
    return revenue.revenue_by_hour_of_day(_lake_rides(spark, tables_dir, "agent_timestamp", "confort", "travel_cost"))


def top_clients_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` client accounts with the highest revenue over the lake."""
    _start(spark)
    return revenue.top_clients(_lake_rides(spark, tables_dir, "client_nom", "travel_cost"), k)


def client_location_grid(spark: SparkSession, tables_dir: str, zoom: int = 12) -> DataFrame:
    """Ride counts per map tile of the client position (dashboard map)."""
    _start(spark)
    return revenue.location_grid(_lake_rides(spark, tables_dir, "client_location"), "client", zoom)


def driver_location_grid(spark: SparkSession, tables_dir: str, zoom: int = 12) -> DataFrame:
    """Ride counts per map tile of the driver position (dashboard map)."""
    _start(spark)
    return revenue.location_grid(_lake_rides(spark, tables_dir, "driver_location"), "driver", zoom)


def revenue_by_cluster_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the hourly revenue table from the lake and write it,
    partitioned by day; returns the table read back."""
    _start(spark)
    hourly = revenue.hourly_revenue(_zoned_lake(spark, tables_dir, "agent_timestamp", "confort", "travel_cost", "client_location"))
    out = session.run_dir(spark, "hourly-revenue")
    files.write_hourly_table(hourly, out)
    return files.read_hourly_table(spark, out)


def latest_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: the stored hourly revenue on the newest ride's day."""
    _start(spark)
    lines = lake.read_lake_lines(spark, _table(tables_dir, "ride_lake"))
    # The newest time does not depend on repeated lines: no dedup shuffle,
    # and only the time is decoded.
    hourly = spark.read.parquet(_table(tables_dir, "hourly_revenue"))
    return reports.latest_day_revenue(lake.ride_times(lines), hourly)


def latest_day_revenue_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-day report end to end: zones, the hourly table (written),
    then the newest day."""
    _start(spark)
    lines = lake.read_lake_lines(spark, _table(tables_dir, "ride_lake"))
    centroids = spark.read.parquet(_table(tables_dir, "zone_centroids"))
    hourly = revenue.hourly_revenue(
        revenue.assign_zone(lake.lake_rides(lines), centroids))
    out = session.run_dir(spark, "hourly-revenue")
    files.write_hourly_table(hourly, out)
    stored = files.read_hourly_table(spark, out, with_day=True)
    # Every ride with a time is in the table, in an hour of its own UTC day,
    # so the newest hour falls on the newest ride's day: no second lake scan.
    newest = stored.select(F.col("window_start").alias("agent_timestamp"))
    return reports.latest_day_revenue(newest, stored)


def hourly_revenue_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a stored hourly table with its merged rows, one per hour,
    class and zone.  The given table is first stored (partitioned by day) in
    the shared folder, partial rows included, then merged in place; returns
    the stored table read back."""
    _start(spark)
    stored = session.run_dir(spark, "hourly-revenue")
    files.write_hourly_table(spark.read.parquet(_table(tables_dir, "hourly_revenue")), stored)
    files.replace_hourly_table(spark, stored)
    return files.read_hourly_table(spark, stored)


def hourly_revenue_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored hourly revenue with the archived rides: every hour,
    class and zone whose figures disagree."""
    _start(spark)
    zoned = _zoned_lake(spark, tables_dir, "agent_timestamp", "confort", "travel_cost", "client_location")
    return revenue.reconcile_hourly(spark.read.parquet(_table(tables_dir, "hourly_revenue")), zoned)


def _archive(rides: DataFrame, path: str, *extra: str) -> None:
    """Add rides to the JSON lake at ``path``, each under the name of its time."""
    named = rides.withColumn("object_name", archive_object_name(F.col("agent_timestamp")))
    files.write_lake_json(named, path, extra_columns=["object_name", *extra])


def lake_distinct_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the lake of rides that were archived again and again: write each
    once, under its first time, as a new JSON lake, and return them with the
    number of copies found."""
    _start(spark)
    session.shared_dir(spark)
    rides = archive.distinct_rides(_lake_rides(spark, tables_dir, "object_name", *flatten.FLAT_RIDE_FIELDS)).checkpoint(eager=True)
    _archive(rides, session.run_dir(spark, "clean-lake"))
    return rides


def open_ride_data(spark: SparkSession, tables_dir: str, k: int = 5, zoom: int = 16) -> DataFrame:
    """Release the archived rides as open data: each once, without names, in
    the finest map tile (up to ``zoom``) that ``k`` clients share on its day."""
    _start(spark)
    session.shared_dir(spark)
    rides = archive.distinct_rides(_lake_rides(spark, tables_dir, "object_name", *flatten.FLAT_RIDE_FIELDS))
    return release.open_rides(rides, k, zoom)


def lake_relayout_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite lake rides as JSON lines partitioned by UTC day and read the
    new layout back."""
    _start(spark)
    lines = lake.read_lake_lines(spark, _table(tables_dir, "ride_lake"))
    files.write_quarantine(lake.lake_quarantine(lines),
                           session.run_dir(spark, "lake-quarantine"))
    out = session.run_dir(spark, "lake-by-day")
    files.write_lake_json(lake.lake_rides(lines), out)
    return files.read_lake_json(spark, out)


def warehouse_backfill_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append lake rides to a day-partitioned warehouse table and read it back."""
    _start(spark)
    lines = lake.read_lake_lines(spark, _table(tables_dir, "ride_lake"))
    files.write_quarantine(lake.lake_quarantine(lines),
                           session.run_dir(spark, "lake-quarantine"))
    out = session.run_dir(spark, "warehouse")
    files.append_warehouse(lake.lake_rides(lines), out)
    return files.read_warehouse(spark, out).select(*lake.LAKE_COLUMNS)


# --- the request topic ------------------------------------------------------

def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation outcome and reject reason of every request message."""
    _start(spark)
    return _decoded_requests(spark, tables_dir).select(
        "topic", "partition", "offset", "status", "reason").distinct().drop("topic")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request messages per validation outcome and reason, for monitoring."""
    _start(spark)
    return (_decoded_requests(spark, tables_dir)
            .select("topic", "partition", "offset", "status", "reason").distinct()
            .groupBy("status", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def request_outcomes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring of the request feed: outcome counts and rejected share per
    UTC hour of the record time."""
    _start(spark)
    messages = (_decoded_requests(spark, tables_dir)
                .select("topic", "partition", "offset", "timestamp", "status").distinct())
    return requests.outcomes_by_hour(messages)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected messages, unchanged, with their reason to a quarantine
    table and return it read back."""
    _start(spark)
    rejected = _decoded_requests(spark, tables_dir).where(
        F.col("status") == requests.REJECTED).select(
        "topic", "partition", "offset", "timestamp", "reason", "value"
    ).distinct().drop("topic")
    out = session.run_dir(spark, "request-quarantine")
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and fare of every valid request message."""
    _start(spark)
    accepted = _decoded_requests(spark, tables_dir).where(
        F.col("status") == requests.ACCEPTED)
    return requests.price(accepted).select(
        "topic", *requests.PRICED_COLUMNS).distinct().drop("topic")


def request_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price every valid request, flatten it, write the flat rides as JSON
    partitioned by UTC day and return them with their message position."""
    _start(spark)
    accepted = _decoded_requests(spark, tables_dir).where(
        F.col("status") == requests.ACCEPTED)
    flat = requests.flat_priced(requests.price(accepted)).distinct()
    out = session.run_dir(spark, "request-lake")
    files.write_lake_json(flat, out, extra_columns=["topic", "partition", "offset"])
    return files.read_lake_json(spark, out, extra_columns=[
        ("partition", "int"), ("offset", "bigint")]).select(
        "partition", "offset", *flatten.FLAT_RIDE_FIELDS)


# --- the priced topic (batch) -----------------------------------------------

def delivery_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole priced topic from its start and flatten every
    priced ride; undecodable messages go to quarantine."""
    _start(spark)
    messages = topic.spread(topic.read_topic(spark, _table(tables_dir, "priced_rides")))
    files.write_quarantine(flatten.quarantined(messages).distinct(),
                           session.run_dir(spark, "priced-quarantine"))
    return flatten.flat_rides(flatten.decode_priced(messages)).distinct().drop("topic")


def undelivered_rides(spark: SparkSession, tables_dir: str, recovered: str | None = None) -> DataFrame:
    """Find the priced rides that never reached the lake and archive them.

    They are added to the JSON lake in the folder ``recovered`` (a new one by
    default), stamped with the time of the run.  A later run with the same folder
    counts them as archived.
    """
    _start(spark)
    session.shared_dir(spark)
    recovered = recovered or session.run_dir(spark, "recovered-rides")
    archived = _lake_rides(spark, tables_dir, "object_name", *archive.RIDE_CONTENT).unionByName(
        files.read_lake_json(spark, recovered).select("object_name", *archive.RIDE_CONTENT))
    priced = flatten.flat_rides(_decoded_priced(spark, tables_dir)).distinct()
    # Found before they are archived: the folder they go to is one of the inputs.
    missing = archive.not_archived(priced, archived).checkpoint(eager=True)
    _archive(missing, recovered, "topic", "partition", "offset")
    return missing.select("partition", "offset", *archive.RIDE_CONTENT)


def fare_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the published fare of every priced ride against the tariff; the
    fares to correct, with the right ones."""
    _start(spark)
    messages = topic.spread(topic.read_topic(spark, _table(tables_dir, "priced_rides")))
    return requests.audit_fares(messages).distinct().drop("topic")


def search_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-index documents of every deliverable priced ride, written in
    bulk under their ids; returns the documents."""
    _start(spark)
    docs = flatten.index_documents(
        flatten.flat_rides(_decoded_priced(spark, tables_dir)).distinct())
    out = session.run_dir(spark, "search-index")
    files.write_index_bulk(docs, out)
    return files.read_index_bulk(spark, out)


def search_index_bulk_post(spark: SparkSession, tables_dir: str, address: str | None = None, *,
                           user: str | None = None, password: str | None = None,
                           folder: str | None = None) -> DataFrame:
    """Post every deliverable priced ride to the search index at ``address``
    (logging in as ``user``), creating the index if it is missing; returns the
    posted documents as the index then holds them.  Without an address the
    requests are written to ``folder``, and the result is what an index would
    hold after all requests there."""
    _start(spark)
    docs = flatten.index_documents(flatten.flat_rides(_decoded_priced(spark, tables_dir)).distinct())
    if address:
        headers = search_index.login(user, password)
        search_index.create_index(address, SEARCH_INDEX, headers)
        search_index.post_bulk(docs, address, headers=headers)
        return search_index.ride_fields(search_index.held_documents(docs, address, headers=headers))
    folder = folder or session.run_dir(spark, "index-requests")
    search_index.log_bulk(docs, folder)
    posted = search_index.logged_documents(spark, folder).join(docs.select("doc_id"), "doc_id", "left_semi")
    return search_index.ride_fields(posted)


# --- zone models ------------------------------------------------------------

def _checkpointed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone features over points written once to the shared checkpoint
    folder: the standardisation statistics, fitting and reporting then read
    the compact points instead of decoding the lake again, and a lost
    executor does not send the work back to the lake."""
    session.shared_dir(spark)
    pts = clustering.points(_lake_rides(spark, tables_dir)).select(
        "object_name", "agent_timestamp", *clustering.POINT_COLUMNS,
        "confort", "travel_cost").checkpoint(eager=True)
    return clustering.ride_features(pts)


def ride_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised client position of every lake ride that has one."""
    _start(spark)
    return clustering.ride_features(_lake_rides(spark, tables_dir)).select(
        *clustering.FEATURE_COLUMNS)


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Train the zone model, save it with its scaling, and report one row
    per zone."""
    _start(spark)
    features = _checkpointed_features(spark, tables_dir)
    model = clustering.fit_zones(features, k=k)
    zones = clustering.save_zone_model(model, clustering.zone_table(model, features),
                                       session.run_dir(spark, "zone-model"))
    return zones.drop("_zone")


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-zone cost of k-means zone models for k = 2..12, to choose k."""
    _start(spark)
    features = _checkpointed_features(spark, tables_dir)
    return clustering.cost_by_k(features, list(range(2, 13)))


def revenue_by_learned_zone(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Train the zone model on the lake, then rides and revenue per learned zone and class."""
    _start(spark)
    features = _checkpointed_features(spark, tables_dir)
    model = clustering.fit_zones(features, k=k)
    zones = clustering.zone_table(model, features)
    zoned = clustering.assign_learned_zone(model, features, zones)
    return revenue.revenue_by_cluster_comfort(zoned)


def trip_segments(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Kinds of trip by start, end, fare and hour, the most valuable first."""
    _start(spark)
    session.shared_dir(spark)
    rides = clustering.points(_lake_rides(spark, tables_dir), clustering.FEATURES)
    points = rides.select("object_name", "agent_timestamp", *clustering.FEATURES).checkpoint(eager=True)
    return clustering.trip_segments(clustering.ride_features(points, clustering.FEATURES), k)


# --- streams ------------------------------------------------------------------
# Each stream job runs the stream over the whole topic, then returns what its
# sinks hold, read back.  ``bounded`` jobs use an available-now trigger and stop
# by themselves; the others run a continuous trigger until every record is
# processed.  Positions and sinks are kept in the folder ``state``: a job that is
# given the folder of an earlier run goes on where that run ended.  Without one,
# a job starts in a new folder.

_JOB_INTERVAL = "2 seconds"


def _pricing(spark: SparkSession, tables_dir: str, *, bounded: bool, state: str | None = None,
             max_records: int | None = None, interval: str = _JOB_INTERVAL) -> DataFrame:
    _start(spark)
    sinks = flow.price_topic(spark, _table(tables_dir, "ride_requests"), state or session.run_dir(spark, "pricing"),
                             bounded=bounded, max_records=max_records, interval=interval)
    return pricing.read_published(spark, sinks)


def pricing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pricing stage as a continuous stream."""
    return _pricing(spark, tables_dir, bounded=False)


def pricing_available_now(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """One bounded pricing run over every request present at start; returns
    all messages published so far."""
    return _pricing(spark, tables_dir, bounded=True, state=state)


def pricing_stream_rate_limited(spark: SparkSession, tables_dir: str,
                                max_records: int = 1000) -> DataFrame:
    """The pricing stage taking at most ``max_records`` messages per trigger; a
    trigger follows the last one at once while messages are waiting."""
    return _pricing(spark, tables_dir, bounded=False, max_records=max_records, interval="0 seconds")


def _delivery(spark: SparkSession, tables_dir: str, *, bounded: bool, state: str | None = None,
              max_records: int | None = None) -> DataFrame:
    _start(spark)
    sinks = flow.deliver_topic(spark, _table(tables_dir, "priced_rides"), state or session.run_dir(spark, "delivery"),
                               bounded=bounded, max_records=max_records, interval=_JOB_INTERVAL)
    return delivery.read_lake(spark, sinks.lake).select(
        "partition", "offset", *flatten.FLAT_RIDE_FIELDS)


def delivery_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery stage as a continuous stream: index and lake."""
    return _delivery(spark, tables_dir, bounded=False)


def delivery_available_now(spark: SparkSession, tables_dir: str, state: str | None = None,
                           max_records: int | None = None) -> DataFrame:
    """One bounded delivery run over every priced ride present at start, at
    most ``max_records`` per trigger; returns all rides delivered so far."""
    return _delivery(spark, tables_dir, bounded=True, state=state, max_records=max_records)


def ride_flow_run(spark: SparkSession, tables_dir: str, state: str | None = None,
                  max_records: int | None = None) -> DataFrame:
    """One run of the whole flow: price the new requests and publish them,
    deliver what was published to the search index and the lake, and report
    rides and revenue per zone and class over every ride delivered so far."""
    _start(spark)
    state = state or session.run_dir(spark, "ride-flow")
    published = flow.price_topic(spark, _table(tables_dir, "ride_requests"), f"{state}/pricing", max_records=max_records)
    delivered = flow.deliver_topic(spark, pricing.published_topic(published), f"{state}/delivery", max_records=max_records)
    zones = spark.read.parquet(_table(tables_dir, "zone_centroids"))
    return revenue.revenue_by_cluster_comfort(revenue.assign_zone(delivery.read_lake(spark, delivered.lake), zones))


def raw_priced_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every priced-topic message unchanged, by day."""
    _start(spark)
    base = session.run_dir(spark, "raw-archive")
    query = tables.start_raw_archive(
        spark, f"{base}/archive", checkpoint=f"{base}/checkpoint",
        source_path=_table(tables_dir, "priced_rides"), available_now=True)
    runner.run_until_idle(query, bounded=True)
    return read_stored(spark, f"{base}/archive", "partition int, offset long, dt date, value binary")


def warehouse_stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream flattened priced rides into a day-partitioned warehouse table."""
    _start(spark)
    base = session.run_dir(spark, "warehouse-stream")
    query = tables.start_warehouse_append(
        spark, f"{base}/warehouse", checkpoint=f"{base}/checkpoint",
        source_path=_table(tables_dir, "priced_rides"), available_now=True)
    runner.run_until_idle(query, bounded=True)
    return files.read_warehouse(spark, f"{base}/warehouse", "partition int, offset long").select(
        "partition", "offset", *flatten.FLAT_RIDE_FIELDS, "dt")


def stream_assign_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each ride of the delivery stream with its nearest fixed zone."""
    _start(spark)
    zones = zone_grid(spark.read.parquet(_table(tables_dir, "zone_centroids")))
    base = session.run_dir(spark, "zone-scoring")
    query = tables.start_zone_scoring(
        spark, zones, f"{base}/scored", checkpoint=f"{base}/checkpoint",
        source_path=_table(tables_dir, "priced_rides"), available_now=True)
    runner.run_until_idle(query, bounded=True)
    return read_stored(
        spark, f"{base}/scored",
        "partition int, offset long, confort string, travel_cost double, cluster_id int")


def stream_assign_learned_zone(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Train and save the zone model on the lake, then score the delivery
    stream with the saved model."""
    _start(spark)
    features = _checkpointed_features(spark, tables_dir)
    model = clustering.fit_zones(features, k=k)
    model_dir = session.run_dir(spark, "zone-model")
    clustering.save_zone_model(model, clustering.zone_table(model, features), model_dir)
    base = session.run_dir(spark, "learned-zone-scoring")
    query = tables.start_learned_zone_scoring(
        spark, model_dir, f"{base}/scored", checkpoint=f"{base}/checkpoint",
        source_path=_table(tables_dir, "priced_rides"), available_now=True)
    runner.run_until_idle(query, bounded=True)
    return read_stored(
        spark, f"{base}/scored",
        "partition int, offset long, confort string, travel_cost double, cluster_id int")


def revenue_by_comfort_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live figure: rides and revenue per class over the delivery stream, refreshed per trigger."""
    _start(spark)
    base = session.run_dir(spark, "comfort-totals")
    query = rollups.start_comfort_totals(
        spark, f"{base}/totals", checkpoint=f"{base}/checkpoint",
        source_path=_table(tables_dir, "priced_rides"), available_now=False,
        interval=_JOB_INTERVAL)
    runner.run_until_idle(query, bounded=False)
    return rollups.read_comfort_totals(spark, f"{base}/totals")


def revenue_by_comfort_recent_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live dashboard figure over the delivery stream: rides and revenue per
    class in sliding one-hour windows of ingest time."""
    _start(spark)
    base = session.run_dir(spark, "recent-windows")
    query = rollups.start_recent_comfort_windows(
        spark, f"{base}/windows", checkpoint=f"{base}/checkpoint",
        source_path=_table(tables_dir, "priced_rides"), available_now=True)
    runner.run_until_idle(query, bounded=True)
    return rollups.read_recent_windows(spark, f"{base}/windows")


def revenue_by_cluster_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the hourly revenue table current from the lake as a stream, upserting changed hours."""
    _start(spark)
    zones = zone_grid(spark.read.parquet(_table(tables_dir, "zone_centroids")))
    base = session.run_dir(spark, "hourly-stream")
    query = rollups.start_hourly_totals(
        spark, zones, f"{base}/hourly", checkpoint=f"{base}/checkpoint",
        lake_path=_table(tables_dir, "ride_lake"), quarantine=f"{base}/quarantine",
        available_now=True)
    runner.run_until_idle(query, bounded=True)
    return rollups.read_hourly_totals(spark, f"{base}/hourly")
