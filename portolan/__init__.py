"""Foreign-trade statistics on Spark.

The package turns landed export and import records, their code tables and the
publisher's control totals into a current-release store, decoded (enriched)
tables and the family of filtered questions a trade dashboard asks: headline
figures, monthly series, balances, rankings, border-post views, truckloads,
audits and trade-economics indicators. Every job is a lazy Spark DataFrame plan
built from built-in SQL functions, so the same code runs locally and on a
cluster.

Layout:

* ``sources``   -- reading tables, CSV and control-total files, landing folders.
* ``functions`` -- column expressions: labels, number formats, periods.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, folder)``.
* ``streaming`` -- Structured Streaming ingest of file releases.
"""

__version__ = "0.1.0"
