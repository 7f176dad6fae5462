"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents that the stage before it kept, in a table written
to the shared checkpoint folder, and returns those that go on. The last stage
adds the token ids and the text decoded from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.byte_pairs import RANK_FILE, round_trip
from sluice.llm.decontamination import drop_leaks
from sluice.llm.exact_dedup import drop_copies
from sluice.llm.simhash import drop_near_copies
from sluice.llm.texts import staged
from sluice.llm.toxicity import drop_toxic
from sluice.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, root, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def with_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    encoded = round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded.withColumn("decoded", F.col("decoded").cast("string"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", with_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
