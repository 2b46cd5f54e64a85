"""ridelens: daily analytics over date-partitioned bike-share trips, built on Spark.

Subpackages:

* ``sources``   -- fixed-schema readers and writers for tables and date partitions
* ``functions`` -- column expressions (calendar days, feed field parsing)
* ``operators`` -- DataFrame -> DataFrame transformations (summary, registry, retention, ...)
* ``plans``     -- queries over a warehouse folder and the daily file-based jobs
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
