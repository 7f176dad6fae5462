"""Sales and tick message feeds: replay encodings, batch manifests,
decoding, quarantines and batch window counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import feeds as M
from sluice.operators.ticks import clean_ticks, merge_tick_rows
from sluice.session import use_utc
from sluice.sources.tables import read_table

log = logging.getLogger(__name__)


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return clean_ticks(merge_tick_rows(read_table(spark, root, "tick_bars")))


def sales_batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Batches of the sales replay: every purchase row is published once."""
    return M.manifest_for(read_table(spark, root, "purchase_log").select("line_no"))


def decode_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return M.decode_sales(read_table(spark, root, "sales_feed"))


def sales_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return M.sales_rejects(read_table(spark, root, "sales_feed"))


def quarantine(rejects: DataFrame, path: str) -> int:
    """Write rejected messages (value, created_at, reason) to a new
    quarantine table at ``path`` and return how many there were."""
    rejects.write.mode("errorifexists").parquet(path)
    count = rejects.sparkSession.read.parquet(path).count()
    log.info("quarantined %d messages at %s", count, path)
    return count


def sales_window_counts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window counts over the whole stored feed; nothing is late."""
    return M.sliding_counts(decode_sales_feed(spark, root))


def tick_batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Batches of the tick replay: every prepared tick is published once."""
    return M.manifest_for(_prepared(spark, root).select("seq"))


def decode_tick_feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return M.decode_ticks(read_table(spark, root, "tick_feed"))


def tick_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return M.tick_rejects(read_table(spark, root, "tick_feed"))


def sales_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per day and product, redelivered messages counted once."""
    use_utc(spark)
    return M.daily_revenue(read_table(spark, root, "sales_feed"))


#: Watermark delays to compare: from ten seconds to three days.
DELAYS = (10, 60, 600, 3600, 86_400, 259_200)


def sales_watermark_loss(spark: SparkSession, root: str) -> DataFrame:
    """How many window counts each watermark delay would lose."""
    return M.watermark_loss(decode_sales_feed(spark, root), DELAYS)
