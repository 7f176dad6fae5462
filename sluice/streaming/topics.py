"""Message topics.

``FileTopic`` keeps a topic as Parquet files in one folder, with a numbered
subfolder for each publication. Each message has at least a ``value`` column, as
a Kafka record does. Messages of one publication have no order among each other;
``sources.numbered`` replays stored feeds in order.

``kafka_publish`` and ``kafka_subscribe`` are the same operations on Kafka;
they need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from sluice.sources.folders import child_names


class FileTopic:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def publications(self) -> int:
        """How many publications the topic has."""
        return sum(name.startswith("sent=") for name in child_names(self.spark, self.path))

    def publish(self, messages: DataFrame) -> None:
        """Append messages as the topic's next publication."""
        messages.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/sent={self.publications()}")

    def subscribe(self, files_per_trigger: int | None = None, latest_for: str | None = None) -> DataFrame:
        """The topic as a stream, from its earliest message.

        With ``latest_for``, the checkpoint of the query to come, the stream skips
        what was published before the query first started. The start point is kept
        beside the checkpoint, so a restart has the same one.
        """
        schema = StructType([*self.schema.fields]).add("sent", IntegerType())
        reader = self.spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        start = 0
        if latest_for:
            kept = f"{latest_for.rstrip('/')}-start"
            if not child_names(self.spark, kept):
                self.spark.createDataFrame([(self.publications(),)], "start int").coalesce(1).write.parquet(kept)
            start = self.spark.read.schema("start int").parquet(kept).first()["start"]
        return reader.parquet(self.path).where(F.col("sent") >= start).drop("sent")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())


def kafka_publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write rows with ``value`` (and optionally ``key``) to a Kafka topic."""
    cols = [c for c in ("key", "value") if c in messages.columns]
    (
        messages.select(*[F.col(c).cast("binary") for c in cols])
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def kafka_subscribe(
    spark: SparkSession, servers: str, topic: str, starting: str = "latest", max_offsets: int | None = None
) -> DataFrame:
    """A Kafka topic as a stream of (key, value, timestamp) with text values."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("created_at"),
    )


@contextmanager
def all_reports(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep the report of every micro-batch. They end, so the
    reports have a bound."""
    reports = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(reports)
    spark.conf.set(reports, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(reports, before)


def run_until_drained(writer, checkpoint: str, spark: SparkSession):
    """Start a stream writer with the availableNow trigger (everything that is in the
    source now, in as many micro-batches as the source limits allow) and wait for it
    to finish. Returns the finished query, with the report of each micro-batch."""
    with all_reports(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_through(writer, checkpoint: str, spark: SparkSession):
    """Like ``run_until_drained``, for sources that set the size of a micro-batch
    themselves: batch follows batch until the source has no more."""
    with all_reports(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def emit_results(
    df: DataFrame, format: str = "console", rows: int = 20, every: str | None = None, mode: str = "append"
):
    """Show a table, or each micro-batch of a stream, on the console (or a
    memory sink named ``results``). Use ``mode="update"`` for a stream that
    aggregates."""
    if not df.isStreaming:
        df.show(rows, truncate=False)
        return None
    writer = df.writeStream.format(format).outputMode(mode)
    if format == "memory":
        writer = writer.queryName("results")
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start()
