"""DuckDB statements that state the result of some reports in plain SQL.

They run over the input tables registered as DuckDB views under their names
(``ride_lake``, ``hourly_revenue``, ``zone_centroids``) with a UTC time zone,
and serve as an independent check of the Spark jobs.  ``lake_rides`` and
``zoned_rides`` are shared building blocks, added as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

_BLOCKS = ["lake_rides", "zoned_rides"]


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def duckdb_sql(report: str) -> str:
    """One DuckDB statement for ``report``, its building blocks as CTEs."""
    ctes = ",\n".join(f"{b} AS (\n{_read(b)}\n)" for b in _BLOCKS)
    return f"WITH {ctes}\n{_read(report)}"


REPORTS = ["latest_day_revenue", "hourly_revenue_merge", "revenue_by_comfort",
           "revenue_by_cluster", "revenue_by_cluster_comfort",
           "revenue_by_cluster_hour", "daily_revenue_by_cluster_comfort",
           "client_location_grid", "driver_location_grid", "top_revenue_zones",
           "revenue_by_hour_of_day", "top_clients_by_revenue",
           "hourly_revenue_reconcile"]
