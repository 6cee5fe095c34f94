"""shopstream: e-commerce activity analytics on Spark DataFrames and Structured Streaming.

The package turns raw app logs, database change records and warehouse sales into
daily-active-user tables, masked order tables, coupon-abuse alerts, dashboard
metrics and keyword search over sales.  Every operator is a lazy
``DataFrame -> DataFrame`` function, so the same code serves batch backfills and
streaming jobs.

Layout:

* ``functions``  scalar Column builders (time parts, masking, tokenizing, JSON checks)
* ``sources``    table, topic and change-log readers, keyed table writers
* ``operators``  the relational operators of each domain
* ``plans``      ready-made queries over a folder of tables, one function per query
* ``streaming``  long-running jobs: log ingest, DAU, orders, coupon alerts
"""

__version__ = "0.1.0"
