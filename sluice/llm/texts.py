"""Column expressions and batch helpers that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import scratch_dir


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    In a pure ASCII text that is what ``lower`` does, and much faster.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to a new folder under the shared checkpoint directory and
    read them back, so later steps neither recompute them nor depend on the
    executors that made them."""
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """The side of a join that grows with the corpus: both sides are dealt over the
    tasks, however small this one is thought to be. Spark's estimate leaves out the
    rows that a generator adds, and on its word would pass millions of rows through
    the driver."""
    return df.hint("merge")


def free_name(df: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the frame has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> list[Column]:
    """What tells rows apart: the id, and a hash of the text in case ids repeat."""
    return [F.col(id_col).alias("row_id"), F.xxhash64(whole_text(F.col(text_col))).alias("row_hash")]


def keep_marked(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows that ``marks (row_id, row_hash, kept)`` keeps, all columns as they were.

    ``marks`` has a row for each row of ``docs``. Rows equal in id and text share
    a mark; if it keeps them, any one of them stays.
    """
    keys = marks.groupBy("row_id", "row_hash").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    keys = staged(keys.where(~F.col("kept") | (F.col("n") > 1)), "marks")
    row_id, row_hash = row_key(id_col, text_col)
    same = F.col(id_col).eqNullSafe(keys["row_id"]) & (row_hash == keys["row_hash"])
    repeated = docs.join(keys.where("kept"), same, "left_semi")
    hashed = free_name(docs, "row_hash")
    one_each = repeated.withColumn(hashed, row_hash).dropDuplicates([id_col, hashed]).drop(hashed)
    return docs.join(keys, same, "left_anti").unionByName(one_each)
