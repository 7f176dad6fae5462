"""Streaming line counts: reports for arriving objects, and counts for
objects named by queued storage notifications."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.texts import arrival_reports, object_line_counts, resolve_notifications
from sluice.sources.folders import write_files
from sluice.streaming.topics import run_until_drained


REPORT_SCHEMA = "path string, line_count long, result_path string, message string"


def store_reports(reports: DataFrame, store: str, out_path: str, batch: int) -> None:
    """Write each report's message to its own object at ``result_path`` under ``store``,
    and the reports to the table ``out_path``. A batch that runs again replaces both."""
    done = write_files(reports, store, "result_path", "message")
    done.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch}")


def write_arrival_reports(arrivals: DataFrame, store: str, out_path: str, checkpoint: str) -> StreamingQuery:
    """Count lines of each arriving object, skipping the job's own results, and store
    one result object and one table row for each. The checkpoint makes each object
    appear once across restarts."""
    writer = arrival_reports(arrivals).writeStream.foreachBatch(lambda df, i: store_reports(df, store, out_path, i))
    return run_until_drained(writer, checkpoint, arrivals.sparkSession)


def read_reports(spark: SparkSession, out_path: str) -> DataFrame:
    stored = spark.read.schema(REPORT_SCHEMA + ", batch_id long").parquet(out_path)
    return stored.select("path", "line_count", "result_path", "message")


def write_notified_counts(
    queue: DataFrame, look_up: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str
) -> StreamingQuery:
    """Count the lines of the objects that queued messages name (UTF-8 path bytes, keyed
    by event id).

    ``look_up`` gets the distinct paths of a micro-batch and returns ``(path, content)`` of
    those that exist at that moment, so an object stored after the query started is found.
    A message naming no object is reported as missing and processing goes on. Committed
    offsets acknowledge every message, failed ones included."""

    def save(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select("event_id", F.col("value").cast("string").alias("path")).persist()
        try:
            counted = object_line_counts(look_up(messages.select("path").distinct()))
            resolve_notifications(messages, counted).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        finally:
            messages.unpersist()

    return run_until_drained(queue.writeStream.foreachBatch(save), checkpoint, queue.sparkSession)
