"""Exact duplicates by a tree merge of sorted digest runs.

Every row becomes a small record: the SHA-256 digest and byte length of its
normalised text, and its id. A hash of the id deals the records into runs. Each
round then merges ``fan`` neighbouring runs into one, sorted by digest, keeping
one record per digest and run: the id that stays and the number of rows it
stands for. After the last round one run is left, with one record per distinct
text. A text with very many copies therefore never meets in one task: each
round sends at most ``fan`` records of it to a merge.

Only the records travel through the rounds. The plan holds built-in functions
alone; Spark merges with sort aggregation, as the kept value is a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import ascii_lower, keep_marked, row_key, staged, whole_text
from sluice.sources.tables import read_table

FAN = 8


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes after lower-casing A-Z; null is empty."""
    return F.unhex(F.sha2(ascii_lower(whole_text(text)), 256))


def merge_runs(records: DataFrame, runs: int, fan: int = FAN) -> DataFrame:
    """Merge records ``(digest, n_bytes, id)`` into one row per text.

    Returns ``digest, n_bytes, keep_id, group_size``: the largest id and how many
    rows have the text. A null id counts as smaller than any other.
    """
    key = ["run", "digest", "n_bytes"]
    run = F.pmod(F.xxhash64("id"), F.lit(runs)).cast("int")
    merged = (
        records.withColumn("run", run)
        .groupBy(*key)
        .agg(F.max(F.struct("id")).alias("top"), F.count("*").alias("group_size"))
    )
    while runs > 1:
        runs = -(-runs // fan)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan).cast("int"))
            .groupBy(*key)
            .agg(F.max("top").alias("top"), F.sum("group_size").alias("group_size"))
        )
    return merged.select("digest", "n_bytes", F.col("top.id").alias("keep_id"), "group_size")


def _runs(spark: SparkSession) -> int:
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id, row_hash, digest, keep_id, group_size, kept``.

    Texts are equal when identical after lower-casing A-Z; null equals the empty
    text. The row with the largest id stays. Rows that repeat both id and text
    are one document delivered twice and carry the same mark. An empty table
    gives an empty result; other columns are ignored.
    """
    text = F.col(text_col)
    records = staged(
        docs.select(
            *row_key(id_col, text_col),
            text_digest(text).alias("digest"),
            F.octet_length(whole_text(text)).alias("n_bytes"),
        ),
        "digests",
    )
    runs = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    merged = merge_runs(records.select(F.col("row_id").alias("id"), "digest", "n_bytes"), runs)
    return records.join(merged, ["digest", "n_bytes"]).select(
        "row_id",
        "row_hash",
        "digest",
        "keep_id",
        "group_size",
        F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without copies, all columns kept.

    Of equal texts the row with the largest id stays; of rows that repeat both id
    and text, any one. Of rows that share the largest id but differ in the case
    of A-Z, each spelling stays.
    """
    return keep_marked(docs, mark_copies(docs, id_col, text_col), id_col, text_col)


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays and its group's size."""
    return mark_copies(read_table(spark, root, "documents")).select(
        F.col("row_id").alias("doc_id"),
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
