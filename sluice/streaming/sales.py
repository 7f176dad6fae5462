"""Sales stream: watermarked sliding-window counts over the sales topic, and
the side output of events the watermark drops.

The counting query runs Spark's stateful window aggregation in update mode.
Each micro-batch stores its changed windows, and every ``COMPACT_EVERY``th one
merges all changes so far into a table with one row per window. Reading takes
that table and the few changes after it, however many batches have run. A batch
replaces its own folders, so running it again after a restart changes nothing.

Spark drops a row of a closed window by the watermark that the micro-batch before
reported. The side output takes those reports from the counting query itself.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.feeds import decode_sales, is_json_object
from sluice.sources.folders import child_names
from sluice.streaming.topics import run_until_drained

SALES_MESSAGE = "value string, created_at timestamp"
DELAY = "10 seconds"
SIZE = "10 seconds"
SLIDE = "5 seconds"
COUNTS = "window_start timestamp, window_end timestamp, record_count long"
#: Micro-batches between two merges of the stored changes.
COMPACT_EVERY = 20
METRICS = (
    "batch_id long, input_rows long, watermark string, rows_dropped_by_watermark long, undecodable_messages long"
)


class BatchMetrics(NamedTuple):
    """One micro-batch of a counting query. An event lies in two windows, so it can
    count twice among the dropped rows."""

    batch_id: int
    input_rows: int
    watermark: str | None
    rows_dropped_by_watermark: int
    undecodable_messages: int


def batch_metrics(query) -> list[BatchMetrics]:
    """The figures of each micro-batch that ``query`` has reported."""
    found = []
    for report in query.recentProgress:
        p = json.loads(report.json) if hasattr(report, "json") else dict(report)
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
        bad = (p.get("observedMetrics", {}).get("messages") or {}).get("undecodable") or 0
        found.append(BatchMetrics(p["batchId"], p.get("numInputRows", 0), p.get("eventTime", {}).get("watermark"), dropped, bad))
    return found


def metrics_table(spark: SparkSession, metrics: list[BatchMetrics]) -> DataFrame:
    """The figures as a table, one row per micro-batch."""
    return spark.createDataFrame(metrics, METRICS).withColumn("watermark", F.to_timestamp("watermark"))


def count_windows(
    spark: SparkSession,
    messages: DataFrame,
    updates: str,
    checkpoint: str,
    delay: str = DELAY,
    size: str = SIZE,
    slide: str = SLIDE,
    every: str | None = None,
    run=run_until_drained,
):
    """Decode streaming sales messages, count events per sliding window with
    a watermark and store each micro-batch's changed windows. With ``every``
    (e.g. "5 seconds") the query is started live on a processing-time
    trigger and returned; without it the query drains what the topic holds
    now and stops, and the metrics of its micro-batches are returned; ``run``
    says how to drain it."""
    observed = messages.observe(
        "messages", F.count_if(~F.coalesce(is_json_object(F.col("value")), F.lit(False))).alias("undecodable")
    )
    events = decode_sales(observed).filter(F.col("event_time").isNotNull())
    counts = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size, slide))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        window = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
        store_updates(batch.select(*window, "record_count"), updates, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(save)
    if every:
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
    return batch_metrics(run(writer, checkpoint, spark))


def store_updates(changed: DataFrame, updates: str, batch_id: int, every: int = COMPACT_EVERY) -> None:
    """Store one micro-batch's changed windows under ``updates``, and the merged table if
    this is an ``every``th batch."""
    changed.write.mode("overwrite").parquet(f"{updates}/changes/batch_id={batch_id}")
    if batch_id % every == every - 1:
        merged = final_counts(changed.sparkSession, updates, batch_id)
        merged.write.mode("overwrite").parquet(f"{updates}/merged/upto={batch_id}")


def final_counts(spark: SparkSession, updates: str, upto: int | None = None) -> DataFrame:
    """Each window's latest count, or its count after micro-batch ``upto``."""
    last = float("inf") if upto is None else upto
    merged = [int(name.split("=")[1]) for name in child_names(spark, f"{updates}/merged") if name.startswith("upto=")]
    base = max((batch for batch in merged if batch < last), default=-1)
    changes = spark.read.schema(f"{COUNTS}, batch_id long").parquet(f"{updates}/changes").where(F.col("batch_id") > base)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    if base >= 0:
        known = spark.read.schema(COUNTS).parquet(f"{updates}/merged/upto={base}")
        changes = changes.unionByName(known.withColumn("batch_id", F.lit(base).cast("long")))
    return changes.groupBy("window_start", "window_end").agg(F.max_by("record_count", "batch_id").alias("record_count"))


def store_arrivals(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str, run=run_until_drained) -> None:
    """Store the decoded events of each micro-batch. Run beside ``count_windows`` on the
    same topic with the same limits, so both see the same messages in each batch."""

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/arrival={batch_id}")

    events = decode_sales(messages).where(F.col("event_time").isNotNull())
    run(events.writeStream.foreachBatch(save), checkpoint, spark)


def late_events(
    spark: SparkSession, arrivals: str, metrics: list[BatchMetrics], size_seconds: int = 10, slide_seconds: int = 5
) -> DataFrame:
    """The stored events that lost a window to the watermark, with the counting query's
    micro-batch and ``lost_windows``, the starts of the windows they are missing from.

    ``metrics`` are the counting query's, from its first micro-batch on. Batches
    without messages are its own; the others match the stored ones in order.
    """
    reported = [None, *(m.watermark for m in metrics)]
    fed = [(m.batch_id, reported[i]) for i, m in enumerate(metrics) if m.input_rows]
    horizons = spark.createDataFrame([(i, *x) for i, x in enumerate(fed)], "arrival int, batch_id long, closed string")
    events = spark.read.schema(
        "event_time timestamp, user_id int, product_id int, quantity int, price double, created_at timestamp, arrival int"
    ).parquet(arrivals)
    last = F.floor(F.unix_seconds("event_time") / slide_seconds) * slide_seconds
    starts = F.transform(
        F.sequence(F.lit(size_seconds // slide_seconds - 1), F.lit(0)), lambda i: F.timestamp_seconds(last - i * slide_seconds)
    )
    closed = F.to_timestamp("closed") - F.make_interval(secs=F.lit(size_seconds))
    # one row per micro-batch, so the broadcast side stays small
    return (
        events.join(F.broadcast(horizons), "arrival")
        .withColumn("lost_windows", F.filter(starts, lambda start: start <= closed))
        .where(F.size("lost_windows") > 0)
        .drop("arrival", "closed")
    )
