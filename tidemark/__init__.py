"""tidemark: order, payment and mobile top-up log analytics on Spark.

The package turns raw stream records (text and JSON lines with their topic,
partition and offset) into typed tables, locates each order by the address
range of its buyer and each top-up by its province code, and computes revenue,
per-customer averages, success and failure counters and rankings. Every
transformation is a plain ``DataFrame -> DataFrame`` function, so the same code
serves batch jobs and Structured Streaming queries.

Layout:

* ``functions``  column expressions (whole-number and IPv4 parsing, prefixes)
* ``sources``    log tables, dimension files, topic streams and publishing
* ``operators``  parsing, enrichment joins, aggregates and reports
* ``sinks``      key-value entries, keyed report tables, JDBC writers
* ``streaming``  the long-running jobs built from the operators
* ``plans``      one entry point per job, taking ``(spark, root)``
"""

__version__ = "0.1.0"
