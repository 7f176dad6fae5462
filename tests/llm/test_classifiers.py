"""Learned scores on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.labelled import fold, labelled_sample
from sluice.llm.quality import AdditiveModel, fit_additive, learn_quality, quality_scorer, text_features
from sluice.llm.toxicity import SpanTagger, drop_toxic, fit_tagger, learn_toxicity, toxicity_scorer, windows

from .conftest import ODD_ROWS

PLAIN = "river stone window garden letter music winter market little yellow bridge silver".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: rude ones hold a made-up insult, poor ones repeat one word."""
    draw, docs, labels = random.Random(5), [], []
    for i in range(600):
        words = [draw.choice(PLAIN) + draw.choice(["", "s", "ly"]) for _ in range(draw.randint(5, 90))]
        rude, poor = i % 3 == 0, i % 4 == 0
        if poor:
            words = [words[0]] * len(words)
        if rude:
            words.insert(draw.randrange(len(words)), "grobnak" + draw.choice(["", "s", "ish"]))
        docs.append((i, " ".join(words)))
        labels.append((i, int(not poor), int(rude)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


def test_toxicity_of_held_out_texts(spark, labelled):
    docs, labels = labelled
    score = toxicity_scorer(spark, learn_toxicity(docs, labels))
    rows = docs.where(fold() == 0).join(labels, "doc_id").select("text", "toxic", score(F.col("text")).alias("t")).collect()
    assert len(rows) > 80
    assert all((r.t.score >= 0.5) == bool(r.toxic) for r in rows)
    assert all({r.text[s.begin : s.end][:7] for s in r.t.spans} == ({"grobnak"} if r.toxic else set()) for r in rows)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("text like '%grobnak%'").count() == 0 and kept.count() == 400


def test_quality_of_held_out_texts(spark, labelled):
    docs, labels = labelled
    score = quality_scorer(spark, learn_quality(docs, labels))
    rows = docs.where(fold() == 0).join(labels, "doc_id").select("quality", score(F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in rows]) > 0.95


def test_scores_of_odd_rows(spark, labelled, odd_docs, no_docs):
    docs, labels = labelled
    toxic = toxicity_scorer(spark, learn_toxicity(docs, labels))(F.col("text"))
    good = quality_scorer(spark, learn_quality(docs, labels))(F.col("text"))
    rows = odd_docs.select(toxic.alias("toxic"), good.alias("good")).collect()
    assert len(rows) == len(ODD_ROWS)
    assert all(0 <= r.toxic.score < 0.5 and not r.toxic.spans and 0 <= r.good <= 1 for r in rows)
    assert no_docs.select(toxic, good).count() == 0


def test_learning_without_labels(spark, odd_docs, labelled):
    none = labelled[1].limit(0)
    assert drop_toxic(odd_docs, none).count() == len(ODD_ROWS)
    score = quality_scorer(spark, learn_quality(odd_docs, none))
    assert {round(r[0], 3) for r in odd_docs.select(score(F.col("text"))).collect()} == {0.5}


def test_sample_leaves_out_the_held_out_fold(labelled):
    docs, labels = labelled
    held_out = {r.text for r in docs.where(fold() == 0).collect()}
    sample = labelled_sample(docs, labels, "toxic", 50, 10_000, per_class=True).collect()
    assert sorted(r.label for r in sample) == [0] * 50 + [1] * 50
    assert not held_out & {r.text for r in sample}


def test_token_chances_by_brute_force():
    """Forward-backward gives the share of all state paths that pass a toxic token."""
    tagger = SpanTagger(np.zeros(4), np.array([[0.3, -0.7], [-0.4, 0.9]]))
    emissions = np.array([[0.5, -1.0, 2.0, 0.1]])
    paths = [[p >> i & 1 for i in range(4)] for p in range(16)]
    weights = [
        np.exp(sum(e for e, s in zip(emissions[0], p) if s) + sum(tagger.moves[a, b] for a, b in zip(p, p[1:]))) for p in paths
    ]
    want = [sum(w for w, p in zip(weights, paths) if p[i]) / sum(weights) for i in range(4)]
    chances, pairs = tagger.chances(emissions)
    assert np.allclose(chances[0], want, atol=1e-5)
    both = sum(w * (p[0] and p[1]) + w * (p[1] and p[2]) + w * (p[2] and p[3]) for w, p in zip(weights, paths)) / sum(weights)
    assert np.isclose(pairs[1, 1], both, atol=1e-5) and np.isclose(pairs.sum(), 3, atol=1e-5)


def test_windows_hold_every_token_once():
    at = windows(np.array([0, 3, 64, 65, 0, 1]))
    assert sorted(at[at >= 0].tolist()) == list(range(133))


def test_clean_texts_only():
    assert fit_tagger([b"nothing rude"], [0]).token_chances(np.array([0, 1]), [b"a", b"b"], np.array([2])).max() < 0.01


def test_interaction_of_two_features():
    """Neither feature tells anything alone; the pair's table does."""
    rng = np.random.default_rng(1)
    features = np.zeros((2000, len(text_features(b"a"))))
    features[:, :2] = rng.random((2000, 2))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = fit_additive(features[:1500], labels[:1500])
    assert isinstance(model, AdditiveModel) and (0, 1) in model.pairs
    assert ((model.score(features[1500:]) > 0.5) == labels[1500:]).mean() > 0.9
