"""Text object jobs: line reports, lines, notifications and the two
streaming line-count jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import texts as X
from sluice.session import scratch_dir
from sluice.sources.folders import child_names
from sluice.sources.tables import read_table
from sluice.sources.texts import named_text_objects, new_text_objects
from sluice.streaming.files import REPORT_SCHEMA, read_reports, store_reports, write_arrival_reports, write_notified_counts
from sluice.streaming.topics import FileTopic

log = logging.getLogger(__name__)

QUEUE_SCHEMA = "event_id string, value binary"
COUNT_SCHEMA = "event_id string, path string, line_count long, status string"
ARRIVAL_SCHEMA = "path string, content string, updated timestamp"


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_objects")


def file_line_report(spark: SparkSession, root: str) -> DataFrame:
    return X.line_report(_objects(spark, root))


def split_text_lines(spark: SparkSession, root: str) -> DataFrame:
    return X.object_lines(_objects(spark, root))


def publish_file_notifications(spark: SparkSession, root: str) -> DataFrame:
    return X.notification_messages(read_table(spark, root, "file_events"))


def publish_notifications_job(spark: SparkSession, events: DataFrame, queue: FileTopic) -> DataFrame:
    """Publish each event's path bytes to the queue and return the event
    log (id, type, bucket, name, metageneration and times), which is also
    appended to ``<queue>.log`` as Parquet."""
    messages = X.notification_messages(events)
    queue.publish(messages.select("event_id", F.encode("message", "UTF-8").alias("value")))
    logged = events.select("event_id", "event_type", "bucket", "name", "metageneration", "time_created", "updated")
    logged.write.mode("append").parquet(f"{queue.path.rstrip('/')}.log")
    log.info("published notifications to %s", queue.path)
    return logged


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts of all micro-batches, without the folder names' ``batch_id``."""
    return spark.read.schema(COUNT_SCHEMA).parquet(path).select("event_id", "path", "line_count", "status")


def notified_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the notifications to a queue and consume it as a stream. Each micro-batch
    looks up the objects that its messages name, in the table as it is then."""
    work = scratch_dir(spark, "notified-line-counts")
    queue = FileTopic(spark, f"{work}/queue", QUEUE_SCHEMA)
    publish_notifications_job(spark, read_table(spark, root, "file_events"), queue)

    def look_up(paths: DataFrame) -> DataFrame:
        return _objects(spark, root).join(paths, "path", "left_semi")

    write_notified_counts(queue.subscribe(), look_up, f"{work}/counts", f"{work}/checkpoint")
    return read_counts(spark, f"{work}/counts")


def notified_line_counts_job(queue: FileTopic, store: str, out_path: str, checkpoint: str) -> DataFrame:
    """Resolve the notifications queued since the last run against the files under
    ``store``; the counts of all runs so far."""
    write_notified_counts(queue.subscribe(), lambda paths: named_text_objects(paths, store), out_path, checkpoint)
    return read_counts(queue.spark, out_path)


def stream_line_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored objects as a stream of arrivals, count each one's lines and
    store a result object and a table row for every kept object."""
    work = scratch_dir(spark, "line-reports")
    # a pattern, as a stream can't start from the path of a single file
    arrivals = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(f"{root.rstrip('/')}/text_objects.parque[t]")
    write_arrival_reports(arrivals, f"{work}/store", f"{work}/reports", f"{work}/checkpoint")
    return read_reports(spark, f"{work}/reports")


def stream_line_reports_job(spark: SparkSession, store: str, out_path: str) -> DataFrame:
    """Report the files that have arrived under ``store`` (``<bucket>/<name>`` below it)
    since the last run: a result object for each beside it, and a row in the table
    ``out_path``. The job's own ``results_`` objects are skipped."""
    batches = [int(name.partition("=")[2]) for name in child_names(spark, out_path) if name.startswith("batch_id=")]
    seen = read_reports(spark, out_path) if batches else spark.createDataFrame([], REPORT_SCHEMA)
    arrived = X.arrival_reports(new_text_objects(spark, store, seen))
    store_reports(arrived, store, out_path, max(batches, default=-1) + 1)
    return read_reports(spark, out_path)


def storage_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects never announced, announced ones missing, deleted ones still stored."""
    return X.audit_notifications(read_table(spark, root, "file_events"), _objects(spark, root))
