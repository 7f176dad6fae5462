"""Token ids and counts against the tokenizers' own libraries."""

import os
import string

import pytest
import regex
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm.byte_pairs import RANK_FILE, SPLIT_PATTERN, BytePairCodec, decoder, encoder, parse_ranks, round_trip
from sluice.llm.token_counts import TOKENIZER_FILE, count_batch, count_tokens

from .conftest import ODD_ROWS

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(FOLDER, RANK_FILE), "rb") as file:
        return BytePairCodec(parse_ranks(file.read()))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


@pytest.fixture(scope="module")
def words():
    return tokenizers.Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER_FILE))


def encoded(codec, text):
    pieces = [p.encode() for p in regex.findall(SPLIT_PATTERN, text)]
    return codec.encode_pieces(pieces)[0].tolist() if pieces else []


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_ids_of_any_text(codec, library, text):
    assert encoded(codec, text) == library.encode_ordinary(text)


@pytest.mark.parametrize("text", ["a" * 3000, "ab" * 700 + "é" * 400, string.ascii_letters * 40, " " * 900 + "x"])
def test_long_pieces(codec, library, text):
    assert encoded(codec, text) == library.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark, odd_docs, no_docs, library):
    path = os.path.join(FOLDER, RANK_FILE)
    rows = round_trip(odd_docs, path).collect()
    assert [r.ids for r in rows] == [library.encode_ordinary(text or "") for _, text, _ in ODD_ROWS]
    assert [bytes(r.decoded).decode() for r in rows] == [text or "" for _, text, _ in ODD_ROWS]
    assert round_trip(no_docs, path).count() == 0
    ids = odd_docs.select(encoder(spark, path)("text").alias("ids"))
    assert [bytes(r[0]).decode() for r in ids.select(decoder(spark, path)("ids")).collect()] == [t or "" for _, t, _ in ODD_ROWS]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "É", "é", " ", "\x1c", "\u0085", " ", "12", "'s", "<|endoftext|>", "\n", "ΑΣ", "!?"])))
def test_counts_by_word(words, parts):
    text = "".join(parts)
    assert count_batch([text.encode()], words)[0] == len(words.encode(text, add_special_tokens=False).ids)


def test_cache_of_counts(spark, odd_docs, no_docs, words, tmp_out):
    path, cache = os.path.join(FOLDER, TOKENIZER_FILE), os.path.join(tmp_out, "cache")
    want = sorted(len(words.encode(text or "", add_special_tokens=False).ids) for _, text, _ in ODD_ROWS)
    for _ in range(2):  # the second run finds all counts in the cache
        counted = count_tokens(odd_docs, path, cache)
        assert counted.columns == odd_docs.columns
        assert sorted(r.n_tokens for r in counted.collect()) == want
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count() == 6
    assert count_tokens(no_docs, path, cache).count() == 0
    # what the cache says is believed: nothing is encoded again
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(9).cast("long")).write.parquet(cache + "-nines")
    assert {r.n_tokens for r in count_tokens(odd_docs, path, cache + "-nines").collect()} == {9}
