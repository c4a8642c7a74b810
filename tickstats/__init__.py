"""Multi-resolution price statistics and z-scores on Spark.

The package turns raw price ticks into per-symbol mean and sample standard
deviation over several tumbling event-time windows, scores every tick against
the statistics of the window before its own, and delivers the results to
message topics, folders or document collections.  Every transformation is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on batch tables and in Structured Streaming.

Subpackages:

* ``functions`` – column expressions (text parsing, time buckets, z-score, JSON).
* ``operators`` – DataFrame operators (message codecs, window statistics,
  tick/statistics matching, nesting and flattening).
* ``sources``   – tables, message topics and sinks (files, Kafka, MongoDB).
* ``streaming`` – stateful streaming forms and the long-running jobs.
* ``plans``     – end-to-end queries over a folder of tables.
"""

from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec

__all__ = ["DEFAULT_CATALOGUE", "WindowSpec"]
