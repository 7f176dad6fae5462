"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import whole_text

FOLDS = 5


def fold(id_col: str = "doc_id") -> Column:
    """One of five folds, from the CRC-32 of the id's decimal text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS, F.lit(0))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows: int,
    max_chars: int,
    per_class: bool = False,
    held_out: int = 0,
) -> DataFrame:
    """``(text, label)`` of labelled documents outside the held-out fold.

    At most ``rows`` ids are drawn by a hash of the id, or as many for either value
    of the label. Texts over ``max_chars`` characters, null labels and null ids are
    left out, so the sample's size has a fixed bound.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    known = known.where((fold("labelled_id") != held_out) & F.col("labelled_id").isNotNull() & F.col("label").isin(0, 1))
    groups = [known.where(F.col("label") == value) for value in (0, 1)] if per_class else [known]
    drawn = reduce(DataFrame.union, (g.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows) for g in groups))
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    return (
        texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
        .where(F.char_length("text") <= max_chars)
        .select("text", "label")
    )
