"""The back-off model against a plain computation and its own sum to one."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import language_model
from sluice.llm.language_model import END, WORD_BITS, discounts, learn_language, read_tokens, score_texts

from .conftest import ODD_ROWS


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(300)]
    return spark.createDataFrame([(i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(200)], "doc_id long, text string")


def learned(docs, **sizes):
    return learn_language(docs.select(F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")), **sizes)


def test_probabilities_after_each_word_sum_to_one(docs):
    tables = learned(docs)
    model = tables.model
    chances = np.zeros((len(model.counts), len(model.counts)))
    for before in range(len(chances)):
        chances[before] = 10 ** model.backed_off(before << WORD_BITS | np.arange(len(chances)))
    for pair, gain in zip(model.pairs.tolist(), model.gains):
        chances[pair >> WORD_BITS, pair & (1 << WORD_BITS) - 1] *= 10**gain
    assert len(model.pairs) > 100
    assert np.allclose(chances.sum(axis=1), 1)


def test_sizes_of_what_is_held_do_not_change_scores(docs):
    """The same scores whether words and pairs are held by the model or joined."""

    def scores(**sizes):
        return {r.id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in score_texts(docs, learned(docs, **sizes)).collect()}

    assert scores() == scores(max_pairs=20) == scores(max_pairs=0)
    assert scores() == scores(max_words=12) == scores(max_words=12, max_pairs=20) == scores(max_words=0)


@pytest.mark.parametrize("max_words", [0, 1000])
def test_words_keep_their_own_probability_and_unseen_ones_have_less(spark, max_words):
    """Six texts have one word in common and two each of their own, so no pair counts."""
    train = spark.createDataFrame([(i, f"a{i} common b{i}") for i in range(6)], "doc_id long, text string")
    rows = spark.createDataFrame([(1, "common"), (2, "a3"), (3, "new")], "doc_id long, text string")
    score = {r.id: r.score for r in score_texts(rows, learned(train, max_words=max_words)).collect()}
    assert math.isclose(score[1] - score[2], math.log10(6))
    # 12 words seen once and none seen twice: some 12 * 11 / 2 are unseen
    assert math.isclose(score[3] - score[2], math.log10(13 / 66))


def test_base_score(docs):
    train = docs.where("doc_id % 3 > 0")
    tokens = {r.doc_id: [*r.text.split(), None] for r in docs.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    total, types = sum(counts.values()), len(counts)
    for r in score_texts(docs, learned(train, max_words=12)).collect():
        own = tokens[r.id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own))


def test_odd_rows_and_empty_tables(odd_docs, no_docs, docs):
    rows = score_texts(odd_docs, learned(docs)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(len((t or "").split()) + 1 for _, t, _ in ODD_ROWS)
    assert all(r.score < 0 and np.isfinite(r.score) for r in rows)
    assert score_texts(no_docs, learned(docs)).count() == 0
    assert all(np.isfinite(r.score) and r.n_known == 0 for r in score_texts(odd_docs, learned(no_docs)).collect())
    assert score_texts(odd_docs, learned(odd_docs)).count() == len(ODD_ROWS)


def test_discounts():
    assert np.allclose(discounts({1: 100, 2: 40, 3: 22, 4: 14, 5: 10, 6: 7}, 5)[6:], 1)
    kept = discounts({1: 100, 2: 40, 3: 22, 4: 14, 5: 10, 6: 7}, 5)[1:6]
    assert (0 < kept).all() and (kept < 1).all()
    assert (discounts({}, 5)[1:6] > 0).all()


def test_tokens_end_with_the_end_token():
    hashes, tokens, starts = read_tokens(pa.array([b"A a\xc2\xa0b", b""], pa.binary()))
    assert hashes[0] == END and tokens.tolist() == [1, 2, 0, 0] and starts.tolist() == [0, 3, 4]


def test_white_space_around_texts_is_no_word():
    hashes, tokens, starts = read_tokens(pa.array([b" a\x0b\xff \n", b"\t ", b"A\x1cb"], pa.binary()))
    assert starts.tolist() == [0, 3, 4, 6]
    assert np.flatnonzero(hashes[tokens] == END).tolist() == [2, 3, 5]


def test_pairs_seen_once_never_become_rows(spark):
    """Of 20,000 pairs, frequent ones by one key and rare ones by two, 60 count."""
    numbers = spark.range(10_000, numPartitions=2).select(F.col("id").cast("string").cast("binary").alias("text"))

    def keys(part):
        own = np.array([int(x.as_py()) for x in part])
        # the last thirty numbers are the same pairs as the first thirty
        own[own >= 9970] -= 9970
        pair, word = np.append(own, -own - 1), np.append(np.zeros_like(own), own)
        return pair, word, np.ones_like(pair)

    assert language_model._dealt_pairs(numbers, keys, 7).count() == 2 * 7
    counted = language_model._counted_pairs(numbers, keys, 20_000).collect()
    assert sorted(map(tuple, counted)) == sorted([(i, 0, 2) for i in range(30)] + [(-i - 1, i, 2) for i in range(30)])
