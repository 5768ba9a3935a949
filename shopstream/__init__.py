"""shopstream: a Spark-native pipeline for a shop's clickstream.

Monthly event files and a product catalog are validated and loaded into typed
tables, merged, cleared of repeated events, enriched with product details and
summarised into chart-ready reports. Every step is a DataFrame transformation
that runs on a Spark cluster; only the explicit sinks write.

Subpackages:

* ``sources``   -- reading the event history, the catalog and raw landing lines;
                   strict CSV validation; a versioned table store.
* ``functions`` -- column expressions (time rounding, labels, UUID canonical form).
* ``operators`` -- table-level steps: merge, de-duplication, enrichment,
                   aggregates and data-quality profiles.
* ``plans``     -- the jobs people run, one function per job, taking
                   ``(spark, data_dir)``.
* ``streaming`` -- the same jobs over a live feed with Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
