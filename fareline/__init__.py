"""fareline: price, deliver and analyse taxi ride requests with Spark.

The library is a set of ``DataFrame -> DataFrame`` transforms that run the
same way on batch tables and on Structured Streaming sources:

* ``functions``  column expressions: typed JSON access, great-circle distance,
  fares, cent rounding, ISO time text, map tiles, nearest zone.
* ``sources``    readers for the request/priced topics and the JSON ride lake.
* ``operators``  validation, pricing, flattening, zone tagging, revenue
  roll-ups, location grids and k-means zones.
* ``sinks``      search-index bulk files, JSON lake, warehouse tables,
  quarantine and batch-marked merges of running totals.
* ``streaming``  the pricing and delivery streams and the streaming roll-ups.
* ``plans``      the composed reports, and ``plans.jobs`` with one function per
  job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
