"""tierline: audience scoring and income segmentation on Apache Spark.

The package turns raw browser click logs, device reports, region logs and
demographic predictions into per-user features, scores them with a
configurable scorecard, places users in percentile-based income tiers and
exports one advertising audience per tier.  Side jobs reverse-geocode device
coordinates, match CPU catalogs and compute score diagnostics.

Layout:

* ``sources``   - table readers with explicit schemas, rule lists, file sinks.
* ``functions`` - Column-expression helpers (URL parsing, lookups, geometry).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - runnable jobs and reports taking ``(spark, data_root)``.
* ``streaming`` - Structured Streaming versions of the daily jobs.
"""

__version__ = "0.1.0"
