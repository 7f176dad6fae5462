"""Token counts with a cache of counts by content digest.

A count depends only on the text and the tokenizer. The cache is a Parquet table
of ``(tokenizer, digest, n_tokens)``: the tokenizer's digest covers its file and
library version, the content's digest its text without outer white space. A run
joins the texts to the cache, encodes each distinct text that is missing once,
appends its count, and reads all counts from the cache.

The tokenizers meant here drop white space, so a text has as many tokens as its
words have between them, and each distinct word of a batch is encoded once.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sluice.llm.gather import Numbering
from sluice.llm.texts import free_name, whole_text
from sluice.session import scratch_dir
from sluice.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
ENCODED_AT_ONCE = 4096
#: White space that both the split into words and every tokenizer treat as such.
OUTER_SPACE = " \t\n\r\x0b\x0c"


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tokenizers.Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_batch(texts: list[bytes], tokenizer: tokenizers.Tokenizer) -> np.ndarray:
    """The number of tokens of each text, without added special tokens. Special
    tokens written out in a text count as one, as the tokenizer reads them."""
    numbers = Numbering()
    rows = [numbers.of(text.split()) for text in texts]
    words, counts = [word.decode() for word in numbers], []
    for at in range(0, len(words), ENCODED_AT_ONCE):
        encoded = tokenizer.encode_batch_fast(words[at : at + ENCODED_AT_ONCE], add_special_tokens=False)
        counts.extend(map(len, encoded))
    each = np.array(counts, np.int64)
    return np.array([each[row].sum() for row in rows], np.int64)


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.btrim(whole_text(text), F.lit(OUTER_SPACE)), 256))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` to the rows; a column of that name is replaced.

    Counts missing from the table in ``cache_dir`` are appended to it; the folder
    is made if there is none. Null counts as the empty text and has no tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch([t.as_buffer().to_pybytes() for t in texts], _tokenizer(shared.value)))

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return stored.groupBy("tokenizer", "digest").agg(F.max("n_tokens").alias("n_tokens")).drop("tokenizer")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    text = F.col(text_col)
    distinct = docs.select(content_digest(text).alias("digest"), whole_text(text).alias("text")).dropDuplicates(["digest"])
    misses = distinct.join(cached(), "digest", "left_anti")
    misses.select("digest", count("text").alias("n_tokens"), F.lit(version).alias("tokenizer")).write.mode("append").parquet(
        cache_dir
    )
    digest, counted = free_name(docs, "digest"), free_name(docs, "counted")
    found = cached().toDF(digest, counted)
    kept = [c for c in docs.columns if c.lower() != "n_tokens"]
    return docs.withColumn(digest, content_digest(text)).join(found, digest).select(*kept, F.col(counted).alias("n_tokens"))


def document_tokens(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """Size, token count and a flag for too many tokens, of every document.

    Without ``cache_dir`` the run starts from an empty cache of its own.
    """
    docs = read_table(spark, root, "documents")
    sized = docs.select("doc_id", F.octet_length(whole_text(F.col("text"))).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(
        sized,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        cache_dir or scratch_dir(spark, "token-counts"),
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
