"""Tick anomaly stream with the batch job's windows.

Row-based windows are not allowed on streams. So the stream keeps a small versioned
table: the last ten records of every company. Each micro-batch is put behind these
records and runs through the same block windows as the batch job; the companies' last
ten records then make the table's next version. A company with half of all records
spreads over as many tasks as it has blocks.

A record at or before its company's last position is late, as is a repeat of a record
already seen, in this batch or an earlier one. Late records change nothing and are
kept apart.

A micro-batch reads the version before it and replaces its own output, so running it
again after a restart neither repeats nor loses records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.feeds import has_records, parse_ticks, tick_rows
from sluice.operators.numbering import number_rows
from sluice.operators.ticks import FEATURE_COLUMNS, HISTORY, blocked_windows, price_change_percent, price_flag, volume_flag
from sluice.session import scratch_dir
from sluice.sources.folders import child_names, remove_folder
from sluice.streaming.sales import batch_metrics
from sluice.streaming.topics import FileTopic, run_until_drained

TICK_MESSAGE = "msg_key string, value string, created_at timestamp"
RECORD = "seq long, company string, timestamp timestamp, close double, volume double"
FLAGGED = f"{RECORD}, prev_close double, rolling_avg_volume double, price_change_percent double, anomaly_flag boolean"
RECORD_COLUMNS = ["seq", "company", "timestamp", "close", "volume"]

#: Records in a block of a micro-batch's windows.
BATCH_BLOCK_ROWS = 1 << 17


def mark_late(records: DataFrame, tails: DataFrame) -> DataFrame:
    """Add ``late``: whether a record repeats another one of the batch, or is at or
    before its company's last position in ``tails``."""
    last = tails.groupBy("company").agg(F.max(F.struct("timestamp", "seq")).alias("last"))
    again = F.row_number().over(Window.partitionBy("company", "seq").orderBy("timestamp")) > 1
    time, seq = F.col("last.timestamp"), F.col("last.seq")
    passed = (F.col("timestamp") < time) | ((F.col("timestamp") == time) & (F.col("seq") <= seq))
    marked = records.select(*RECORD_COLUMNS, again.alias("again")).join(last, "company", "left")
    return marked.select(*RECORD_COLUMNS, (F.col("again") | F.coalesce(passed, F.lit(False))).alias("late"))


def last_records(records: DataFrame, history: int = HISTORY) -> DataFrame:
    """The last ``history`` records of each company. Tasks drop all but their own last
    ones before the shuffle."""
    back = Window.partitionBy("company").orderBy(F.desc("timestamp"), F.desc("seq"))
    return records.withColumn("back", F.row_number().over(back)).where(F.col("back") <= history).select(*RECORD_COLUMNS)


def _tails_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    versions = [int(name.split("=")[1]) for name in child_names(spark, f"{out}/tails")]
    before = [version for version in versions if version < batch_id]
    if not before:
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(f"{out}/tails/version={max(before)}")


def advance(records: DataFrame, out: str, batch_id: int, block_rows: int = BATCH_BLOCK_ROWS) -> None:
    """Write one micro-batch's flagged and late records and the next version of the
    companies' last records under ``out``. All three are read from one staged copy, in
    which late records come last, so that the others are numbered without gaps."""
    spark = records.sparkSession
    tails = _tails_before(spark, out, batch_id)
    marked = mark_late(records, tails).withColumn("carried", F.lit(False))
    carried = tails.withColumns({"late": F.lit(False), "carried": F.lit(True)})
    staging = scratch_dir(spark, "tick-batch")
    try:
        numbered = number_rows(marked.unionByName(carried), ["late", "company", "timestamp", "seq"], stage=staging)
        staged = spark.read.schema(f"{RECORD}, late boolean").parquet(staging)
        staged.where("late").select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
        featured = (
            blocked_windows(numbered.where("not late"), block_rows=block_rows)
            .where("not carried")
            .withColumn("price_change_percent", price_change_percent())
            .withColumn("anomaly_flag", price_flag() | volume_flag())
        )
        flags = featured.where("anomaly_flag").select(*FEATURE_COLUMNS)
        flags.write.mode("overwrite").parquet(f"{out}/flagged/batch_id={batch_id}")
        last_records(staged.where("not late")).write.mode("overwrite").parquet(f"{out}/tails/version={batch_id}")
    finally:
        remove_folder(spark, staging)


def tick_records(messages: DataFrame) -> DataFrame:
    """Decoded records with a company and a time (records without are dropped)."""
    return _placed(parse_ticks(messages))


def _placed(parsed: DataFrame) -> DataFrame:
    return tick_rows(parsed).filter(F.col("company").isNotNull() & F.col("timestamp").isNotNull())


def anomaly_writer(messages: DataFrame, out: str, block_rows: int = BATCH_BLOCK_ROWS):
    """A stream writer that detects anomalies in streaming tick messages: flagged records
    go to ``<out>/flagged`` and late ones to ``<out>/late``, one folder per micro-batch."""
    # each message is parsed once, for its records and for the count of those without
    observed = parse_ticks(messages).observe("messages", F.count_if(~has_records(F.col("records"))).alias("undecodable"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            advance(batch, out, batch_id, block_rows)
        finally:
            batch.unpersist()

    return _placed(observed).writeStream.outputMode("append").foreachBatch(save)


def detect_on_stream(
    topic: FileTopic,
    out: str,
    checkpoint: str,
    starting: str = "latest",
    every: str | None = None,
    files_per_trigger: int | None = None,
):
    """Detect anomalies in a topic's messages; see ``anomaly_writer``.

    The query reads what is published after its first start, or with
    ``starting="earliest"`` the whole topic. With ``every`` it is started live on a
    trigger and returned; without it, it drains the topic and returns the metrics of
    its micro-batches, undecodable messages among them."""
    writer = anomaly_writer(topic.subscribe(files_per_trigger, checkpoint if starting == "latest" else None), out)
    if every:
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
    return batch_metrics(run_until_drained(writer, checkpoint, topic.spark))


def flagged(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{FLAGGED}, batch_id long").parquet(f"{out}/flagged").select(*FEATURE_COLUMNS)


def late(spark: SparkSession, out: str) -> DataFrame:
    """Records marked late (at or before their company's last position)."""
    return spark.read.schema(f"{RECORD}, batch_id long").parquet(f"{out}/late").select(*RECORD_COLUMNS)
