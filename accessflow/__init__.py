"""accessflow: gateway access-log analytics on Spark DataFrames and Structured Streaming.

Layers:

* ``functions``  column expressions (JSON decoding, ISO times, trace keys, tokens,
  browser families, exact lower percentiles);
* ``operators``  DataFrame -> DataFrame transforms built from those expressions;
* ``sources``    readers for the stored tables, raw log lines and message streams;
* ``plans``      end-to-end jobs that read tables by path, run operators and write
  partitioned, keyed Parquet tables;
* ``streaming``  Structured Streaming jobs over a message topic.
"""

__version__ = "0.1.0"
