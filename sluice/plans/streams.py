"""Streaming jobs over feeds kept under the checkpoint directory: a feed is stored once,
numbered in arrival or replay order, and one streaming query reads it from number to
number. Each job returns the final contents of its sink."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.feeds import batch_manifest, sales_messages, tick_batches
from sluice.operators.numbering import number_rows
from sluice.operators.ticks import clean_ticks, merge_tick_rows
from sluice.session import scratch_dir, use_utc
from sluice.sources.csv import write_csv
from sluice.sources.numbered import batch_size, store_feed, stream_feed
from sluice.sources.tables import read_table
from sluice.streaming import sales as S
from sluice.streaming import ticks as K
from sluice.streaming.sales import batch_metrics
from sluice.streaming.topics import FileTopic, run_through

log = logging.getLogger(__name__)

PUBLISHED_SALES = "record_no long, batch_no long, line_no long, value string, created_at timestamp"
PUBLISHED_TICKS = "batch_no long, value string, msg_key string, created_at timestamp"


def _store_by_arrival(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Store a feed's messages, numbered in the order in which they arrived."""
    store_feed(number_rows(read_table(spark, root, name), ["created_at", "value"], "place"), "place", path)


def _count_replay(spark: SparkSession, feed: str, number: str, work: str, arrivals: bool = False):
    """Replay a stored feed through the window counts; the metrics of all micro-batches.
    With ``arrivals``, the events of each are stored as well."""
    size = batch_size(spark, feed)
    messages = stream_feed(spark, feed, S.SALES_MESSAGE, number, size)
    metrics = S.count_windows(spark, messages, f"{work}/updates", f"{work}/checkpoint", run=run_through)
    if arrivals:
        again = stream_feed(spark, feed, S.SALES_MESSAGE, number, size)
        S.store_arrivals(spark, again, f"{work}/arrivals", f"{work}/arrivals-checkpoint", run=run_through)
    log.info(
        "sales stream: %d micro-batches, %d window rows dropped by the watermark, %d undecodable messages",
        len(metrics),
        sum(m.rows_dropped_by_watermark for m in metrics),
        sum(m.undecodable_messages for m in metrics),
    )
    return metrics


def _count_feed(spark: SparkSession, root: str, work: str, arrivals: bool = False):
    use_utc(spark)
    _store_by_arrival(spark, root, "sales_feed", f"{work}/feed")
    return _count_replay(spark, f"{work}/feed", "place", work, arrivals)


def sales_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales feed replayed in arrival order, counted per sliding
    window on the stream with a 10 s watermark; final counts per window."""
    work = scratch_dir(spark, "sales-windows")
    _count_feed(spark, root, work)
    return S.final_counts(spark, f"{work}/updates")


def sales_stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch of the sales window stream: input rows, the watermark in
    force, window rows dropped by it and undecodable messages."""
    return S.metrics_table(spark, _count_feed(spark, root, scratch_dir(spark, "sales-metrics")))


def sales_late_drops(spark: SparkSession, root: str) -> DataFrame:
    """The sales events that the window counts lack because the watermark had closed
    a window of theirs, with the micro-batch they arrived in and those windows."""
    work = scratch_dir(spark, "sales-late")
    metrics = _count_feed(spark, root, work, arrivals=True)
    return S.late_events(spark, f"{work}/arrivals", metrics)


def publish_sales(purchases: DataFrame, topic: FileTopic) -> DataFrame:
    """Publish the purchase export as sales messages, batch after batch, and report
    each batch's size and the running total sent."""
    messages = sales_messages(purchases).withColumn("created_at", F.current_timestamp())
    topic.publish(messages)
    return batch_manifest(topic.read())


def publish_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the purchase export to a new sales topic; the published messages."""
    use_utc(spark)
    topic = FileTopic(spark, scratch_dir(spark, "sales-topic"), PUBLISHED_SALES)
    publish_sales(read_table(spark, root, "purchase_log"), topic)
    return topic.read().select("record_no", "batch_no", "line_no", "value")


def replay_sales_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the purchase export as sales messages in time order (batches
    of ten, in batch order) and count them per window on the stream."""
    use_utc(spark)
    work = scratch_dir(spark, "sales-replay")
    messages = sales_messages(read_table(spark, root, "purchase_log")).withColumn("created_at", F.current_timestamp())
    store_feed(messages, "record_no", f"{work}/topic")
    _count_replay(spark, f"{work}/topic", "record_no", work)
    return S.final_counts(spark, f"{work}/updates")


def _detect_replay(spark: SparkSession, feed: str, number: str, work: str) -> None:
    """Replay a stored feed of tick messages through the anomaly stream."""
    messages = stream_feed(spark, feed, K.TICK_MESSAGE, number, batch_size(spark, feed))
    metrics = batch_metrics(run_through(K.anomaly_writer(messages, f"{work}/out"), f"{work}/checkpoint", spark))
    log.info("tick stream: %d undecodable messages", sum(m.undecodable_messages for m in metrics))


def _detect_feed(spark: SparkSession, root: str) -> str:
    use_utc(spark)
    work = scratch_dir(spark, "tick-stream")
    _store_by_arrival(spark, root, "tick_feed", f"{work}/feed")
    _detect_replay(spark, f"{work}/feed", "place", work)
    return f"{work}/out"


def stream_tick_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The stored tick feed replayed in arrival order through the stateful
    anomaly stream; the flagged records."""
    return K.flagged(spark, _detect_feed(spark, root))


def tick_stream_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the tick stream did not process because they arrived at or
    before their company's last position: repeats of records already seen
    (messages delivered twice) and any out-of-order arrivals."""
    return K.late(spark, _detect_feed(spark, root))


def tick_messages(prepared: DataFrame) -> DataFrame:
    """Prepared ticks as packed messages, ready to publish."""
    return tick_batches(prepared).withColumns({"msg_key": F.lit(None).cast("string"), "created_at": F.current_timestamp()})


def publish_ticks(prepared: DataFrame, topic: FileTopic) -> DataFrame:
    """Publish prepared ticks, one message per batch of ten in time order, and report
    each batch's size and the running total sent."""
    topic.publish(tick_messages(prepared))
    records = topic.read().select("batch_no", F.explode(F.from_json("value", "array<struct<seq: long>>")))
    return batch_manifest(records)


def publish_tick_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the prepared ticks to a new tick topic; the published messages."""
    use_utc(spark)
    topic = FileTopic(spark, scratch_dir(spark, "tick-topic"), PUBLISHED_TICKS)
    publish_ticks(clean_ticks(merge_tick_rows(read_table(spark, root, "tick_bars"))), topic)
    return topic.read().select("batch_no", "value")


def replay_tick_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Clean the tick files once (staged), write the cleaned ticks as CSV in
    time order, publish them as packed messages in time order and detect
    anomalies on the resulting stream."""
    use_utc(spark)
    work = scratch_dir(spark, "tick-replay")
    clean_ticks(merge_tick_rows(read_table(spark, root, "tick_bars"))).write.parquet(f"{work}/prepared")
    prepared = spark.read.parquet(f"{work}/prepared")
    write_csv(
        prepared.orderBy(F.col("timestamp").asc_nulls_last(), "seq").withColumn(
            "timestamp", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss")
        ),
        f"{work}/cleaned",
    )
    store_feed(tick_messages(prepared).withColumn("place", F.col("batch_no") + 1), "place", f"{work}/topic")
    _detect_replay(spark, f"{work}/topic", "place", work)
    return K.flagged(spark, f"{work}/out")
