"""Consecutive row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order (so a hot key is split
across partitions by the rest of the order), sorted within each partition,
and tagged with ``monotonically_increasing_id`` (whose low 33 bits are the
position inside the partition). The tagged rows are written once to a
staging folder under the checkpoint directory: range boundaries come from a
sample whose seed depends on the plan, so the partition sizes and the
positions must be read from the same materialised copy. The sizes - one row
per range partition, a table bounded by the partition count - are summed
into offsets and broadcast back.

The order must be total (end it with a unique column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import scratch_dir

_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_no",
    partitions: int | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``; stages the rows at ``stage``
    (a new folder under the checkpoint directory by default).

    Without ``partitions`` the range split uses the session's shuffle
    partition count and adaptive execution may merge neighbouring small
    ranges, which keeps the ranges in order."""
    spark = df.sparkSession
    path = stage or scratch_dir(spark, "numbered")
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    ordered.withColumn("_num_id", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path).withColumns(
        {
            "_num_part": F.shiftright("_num_id", _POSITION_BITS),
            "_num_pos": F.col("_num_id").bitwiseAND((1 << _POSITION_BITS) - 1),
        }
    )
    sizes = tagged.groupBy("_num_part").agg(F.count(F.lit(1)).alias("_num_size"))
    before = Window.orderBy("_num_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_num_part", F.coalesce(F.sum("_num_size").over(before), F.lit(0)).alias("_num_offset")
    )
    # One row per range partition: the broadcast side is bounded by the
    # partition count.
    return (
        tagged.join(F.broadcast(offsets), "_num_part")
        .withColumn(name, F.col("_num_offset") + F.col("_num_pos") + 1)
        .drop("_num_id", "_num_part", "_num_pos", "_num_offset")
    )


def batch_of(row_no: str, size: int = 10) -> Column:
    """Batch number from 0 for the consecutive row numbers (from 1) in the
    column named ``row_no``; exact integer division."""
    return F.expr(f"(`{row_no}` - 1) div {int(size)}")
