"""skytally: aircraft-telemetry analytics on Spark.

The library turns landed JSON snapshots of aircraft state vectors into a typed
observation table, reports the busiest countries and the hourly traffic, keeps
live views current with Structured Streaming, and forecasts the next hour's
traffic with least squares and a random forest.

Sub-packages:

* ``functions`` - column expressions (finite checks, hour labels, defaults).
* ``sources``   - table layout, readers, writers and CSV reports.
* ``operators`` - ``DataFrame -> DataFrame`` transforms (ingest, reports,
  forecasts, change feed).
* ``plans``     - named queries and end-to-end jobs over a table folder.
* ``streaming`` - continuous ingest and live views.
"""

__version__ = "0.1.0"
