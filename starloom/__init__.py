"""starloom: dimensional warehouses and log analytics on Spark.

The package turns raw activity logs, catalogs, nested documents, web server
logs and record streams into star schemas and keyed tables, and answers OLAP,
clickstream, log and text questions over them.  Everything runs as Spark
DataFrame / SQL / Structured Streaming jobs.

Layout:

* ``sources``   - readers and writers (JSON, CSV, text, Parquet, bucketed tables)
* ``functions`` - column expressions shared by the jobs (dates, text, JSON)
* ``operators`` - reusable table operators (joins, loads, checks, windows, OLAP)
* ``plans``     - domain models built from the operators (music, sales, trips, ...)
* ``streaming`` - the record feed: routing, sinks, deduplication, incremental load
* ``jobs``      - runnable entry points that read a folder of tables and run a plan
"""

__version__ = "0.1.0"
