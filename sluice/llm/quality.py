"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature, indexed by the
feature's bin, and one for each of a few pairs of features. Boosting learns them
in cycles: a shallow tree on one feature's bins is fitted to what is left to
explain, a small share of it is added to that feature's table, and the next
feature follows. The pairs that would explain most of the rest get tables in the
same way, from trees that cut both features once.

A score adds one entry of each table, for all texts of a batch at once. Features
are read off the text alone. The training sample has a fixed bound; every text is
scored whole.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from sluice.llm.labelled import fold, labelled_sample
from sluice.llm.texts import whole_text
from sluice.sources.tables import read_table

THRESHOLD = 0.3
#: The sample has at most so many documents, and so long ones.
SAMPLE_ROWS, SAMPLE_CHARS = 12_000, 50_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
CYCLES, RATE, SMOOTHING = 150, 0.1, 1.0

#: Byte classes whose shares are features: upper case, digits, ASCII symbols, white space, outside ASCII.
_CLASSES = np.array(
    [
        [
            65 <= b <= 90,
            48 <= b <= 57,
            33 <= b <= 126 and not chr(b).isalnum(),
            b in b" \t\n\r\x0b\x0c",
            b > 127,
        ]
        for b in range(256)
    ],
    float,
)
FEATURES = (
    "upper digit symbol space wide log_words word_length distinct_words top_word repeated_next distinct_lines line_words "
    "one_letter"
).split()


def text_features(text: bytes) -> list[float]:
    """The features of one text; shares are 0 in an empty text."""
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / max(1, len(text))
    words, lines = text.lower().split(), text.splitlines()
    counts, n = Counter(words), max(1, len(words))
    return [
        *shares.tolist(),
        float(np.log1p(len(words))),
        (len(text) - len(words)) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
        sum(count for word, count in counts.items() if len(word) == 1) / n,
    ]


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SMOOTHING)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The values that a tree of ``depth`` levels gives to a feature's bins."""
    values = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth == 0 or len(gradient) < 2:
        return values
    left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right, right_weight = gradient.sum() - left, weight.sum() - left_weight
    gain = left * _leaf(left, left_weight) + right * _leaf(right, right_weight)
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= gradient.sum() * values[0] + 1e-9:
        return values
    return np.concatenate(
        [shallow_tree(gradient[:cut], weight[:cut], depth - 1), shallow_tree(gradient[cut:], weight[cut:], depth - 1)]
    )


def cross_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of the best tree that cuts both features once, and its gain."""

    def quarters(table: np.ndarray) -> np.ndarray:
        upto = table.cumsum(0).cumsum(1)
        low, rows, columns = upto[:-1, :-1], upto[:-1, -1:], upto[-1:, :-1]
        return np.stack([low, rows - low, columns - low, upto[-1, -1] - rows - columns + low])

    sums, weights = quarters(gradient), quarters(weight)
    leaves = _leaf(sums, weights)
    gain = (sums * leaves).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    below, left = np.arange(len(gradient)) <= i, np.arange(gradient.shape[1]) <= j
    values = np.where(below[:, None], np.where(left, *leaves[:2, i, j]), np.where(left, *leaves[2:, i, j]))
    return values, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; the score is the logistic of their sum."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            rows = np.searchsorted(self.pair_edges[a], features[:, a], side="right")
            total += table[rows, np.searchsorted(self.pair_edges[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labels 0 and 1. Without examples the score is 0.5; with one
    label only, it is close to that label."""
    n = len(labels)
    share = (labels.sum() + 0.5) / (n + 1)
    width = len(FEATURES)
    if not n:
        features = np.zeros((1, width))
        labels = np.array([0.5])
    edges, pair_edges = [_edges(c, BINS) for c in features.T], [_edges(c, PAIR_BINS) for c in features.T]
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, features.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, features.T)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], [], pair_edges, [])
    total = np.full(len(labels), model.base)

    def left_over() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    def crossed(a: int, b: int) -> tuple[np.ndarray, float]:
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        if min(shape) < 2:
            return np.zeros(shape), 0.0
        cell = coarse[a] * shape[1] + coarse[b]
        return cross_tree(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in left_over()))

    for _ in range(CYCLES):
        for at, table in zip(bins, model.tables):
            step = RATE * shallow_tree(*(np.bincount(at, x, len(table)) for x in left_over()))
            table += step
            total += step[at]
    ranked = sorted(combinations(range(width), 2), key=lambda pair: -crossed(*pair)[1])
    model.pairs = ranked[:PAIRS]
    model.pair_tables = [np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)) for a, b in model.pairs]
    for _ in range(CYCLES):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            step = RATE * crossed(a, b)[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


@arrow_udf(ArrayType(DoubleType()))
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(text.as_buffer().to_pybytes()) for text in texts], pa.list_(pa.float64()))


def learn_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model on a bounded sample of the labelled documents, without fold 0."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_CHARS)
    rows = sorted(map(tuple, sample.select("label", features_of("text").alias("features")).collect()))
    features = np.array([r[1] for r in rows], float).reshape(len(rows), len(FEATURES))
    return fit_additive(features, np.array([r[0] for r in rows], float))


def quality_scorer(spark: SparkSession, model: AdditiveModel):
    """A column function from a text to its quality, from 0 to 1. Null counts as the
    empty text, which is scored like any other."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_features(text.as_buffer().to_pybytes()) for text in texts]
        return pa.array(shared.value.score(np.array(rows, float).reshape(len(rows), len(FEATURES))))

    return lambda text: score(whole_text(text))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision of every document."""
    docs = read_table(spark, root, "documents")
    scorer = quality_scorer(spark, learn_quality(docs, read_table(spark, root, "labels")))
    return docs.select("doc_id", (fold() == 0).alias("held_out"), scorer(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
