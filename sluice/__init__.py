"""sluice: batch and streaming data jobs written on the Spark DataFrame, SQL,
Structured Streaming and MLlib APIs.

Subpackages:

- ``sources``: table, CSV, text-object and message-topic readers and writers.
- ``functions``: column expressions (time parsing, line counting, JSON codecs).
- ``operators``: DataFrame -> DataFrame building blocks (numbering, dimension
  history, tick cleaning and features, message feeds, learning).
- ``plans``: the named jobs, each a function of ``(spark, root)`` that reads the
  tables under ``root`` and returns a DataFrame; SQL forms live beside them.
- ``streaming``: Structured Streaming jobs over message topics and file arrivals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
