"""Toxic spans and document scores from a linear-chain conditional random field.

The labels mark whole documents, the field needs marked tokens. They are derived
from a sample: a token of a toxic document counts as toxic if its word, or the
first letters of it, turn up in many different contexts of toxic documents and
hardly ever in clean ones. Counting contexts instead of documents keeps copies
of one toxic text from marking its ordinary words.

The field has two states. A token's features are its word and its first and last
letters, so unseen forms of a known stem are found too. Forward-backward gives
each token's probability of being toxic. A document's score is its most certain
token's; spans of tokens at 0.5 or more are reported as character offsets.

A sequence is a stretch of ``WINDOW`` words; a text is cut into as many as it has.
The sample, and so the model, has a fixed size; every text is scored whole.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sluice.llm.gather import Numbering, offsets
from sluice.llm.labelled import fold, labelled_sample
from sluice.llm.texts import whole_text
from sluice.sources.tables import read_table

WINDOW = 32
BUCKETS = 1 << 18
STARTS, ENDS = (3, 4, 5, 6), (3,)
THRESHOLD = 0.5
#: The sample has at most so many documents of either label, and so long ones.
SAMPLE_ROWS, SAMPLE_CHARS = 3000, 20_000
MIN_CONTEXTS, MIN_ODDS = 4, 30.0

#: ASCII letters in lower case and all bytes outside ASCII make words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[A-Za-z\u0080-\U0010ffff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def word_features(words: list[bytes]) -> np.ndarray:
    """A row of feature buckets for each word; bucket 0 is common to all."""
    columns = [np.zeros(len(words), np.int64)]
    cuts = [lambda w: w, *(lambda w, n=n: w[:n] for n in STARTS), *(lambda w, n=n: w[-n:] for n in ENDS)]
    for kind, cut in enumerate(cuts, 1):
        columns.append(np.fromiter((zlib.crc32(cut(w), kind) for w in words), np.int64, len(words)) % (BUCKETS - 1) + 1)
    return np.stack(columns, axis=1)


def windows(lengths: np.ndarray) -> np.ndarray:
    """Token positions of all windows, one row each, -1 where a text has ended."""
    counts = -(-lengths // WINDOW)
    ends = np.cumsum(lengths)
    first = np.repeat(ends - lengths, counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (first + number * WINDOW)[:, None] + np.arange(WINDOW)
    return np.where(at < np.repeat(ends, counts)[:, None], at, -1)


@dataclass
class SpanTagger:
    """Weights of the toxic state against the clean one, and transition scores."""

    weights: np.ndarray
    moves: np.ndarray

    def chances(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over rows of emissions: each token's chance of being
        toxic, and the expected number of each transition."""
        n, width = emissions.shape
        seen = np.exp(np.clip(emissions, -30, 30)).astype(np.float32)
        clean = np.ones(n, np.float32)
        moves = np.exp(self.moves).astype(np.float32)
        ahead = np.empty((width, 2, n), np.float32)
        state = np.stack([clean, seen[:, 0]])
        ahead[0] = state / state.sum(axis=0)
        for i in range(1, width):
            state = moves.T @ ahead[i - 1]
            state[1] *= seen[:, i]
            ahead[i] = state / state.sum(axis=0)
        toxic = np.empty((n, width), np.float32)
        pairs, after = np.zeros((2, 2)), np.ones((2, n), np.float32)
        for i in range(width - 1, -1, -1):
            both = ahead[i] * after
            toxic[:, i] = both[1] / both.sum(axis=0)
            if i:
                after = after * np.stack([clean, seen[:, i]])
                total = (ahead[i - 1] * (moves @ after)).sum(axis=0)
                pairs += moves * ((ahead[i - 1] / total) @ after.T)
                after = moves @ after
                after /= after.sum(axis=0)
        return toxic, pairs

    def token_chances(self, tokens: np.ndarray, words: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """The chance of every token; ``tokens`` number ``words``, text by text."""
        emission = self.weights[word_features(words)].sum(axis=1)
        at = windows(lengths)
        toxic, _ = self.chances(np.where(at >= 0, emission[tokens[at]], -30.0))
        return toxic[at >= 0]


def mark_tokens(tokens: np.ndarray, features: np.ndarray, lengths: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which tokens of the toxic texts count as toxic themselves."""
    of_text = np.repeat(toxic.astype(bool), lengths)
    around = np.stack([of_text, np.roll(tokens, 1), tokens, np.roll(tokens, -1)], axis=1)
    contexts = np.unique(around, axis=0)
    words, of_toxic = contexts[:, 2], contexts[:, 0] == 1

    def telling(feature: np.ndarray) -> np.ndarray:
        bad = np.bincount(feature[words[of_toxic]], minlength=BUCKETS)
        good = np.bincount(feature[words[~of_toxic]], minlength=BUCKETS)
        odds = (bad / max(1, of_toxic.sum())) / ((good + 0.5) / max(1, (~of_toxic).sum()))
        return ((bad >= MIN_CONTEXTS) & (odds >= MIN_ODDS))[feature]

    _, word, *starts = features.T[: 2 + len(STARTS)]
    # a word that clean texts use by itself is not toxic for its first letters
    unseen = np.bincount(words[~of_toxic], minlength=len(features)) == 0
    marked = telling(word) | (np.logical_or.reduce([telling(start) for start in starts]) & unseen)
    return marked[tokens] & of_text


def fit_tagger(texts: list[bytes], toxic: list[int], steps: int = 240, rate: float = 0.5, seed: int = 7) -> SpanTagger:
    """Fit the field to labelled texts by AdaGrad on its log-likelihood.

    Without toxic texts, or without texts, no token is ever toxic.
    """
    weights, moves = np.zeros(BUCKETS), np.zeros((2, 2))
    weights[0] = -6.0
    numbers = Numbering()
    rows = [numbers.of(words_of(text)) for text in texts]
    lengths = np.array([len(r) for r in rows], np.int64)
    if not lengths.sum() or not any(toxic):
        return SpanTagger(weights.astype(np.float32), moves)
    tokens, features = np.concatenate(rows), word_features(list(numbers))
    marked = mark_tokens(tokens, features, lengths, np.array(toxic))
    at = windows(lengths)
    order, squares, move_squares = np.random.default_rng(seed), np.full(BUCKETS, 1e-2), np.full((2, 2), 1e-2)
    batches = -(-len(at) // 2048)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(order.permutation(len(at)), batches):
            real, now = at[batch] >= 0, features[tokens[at[batch]]]
            tagger = SpanTagger(weights, moves)
            chance, pairs = tagger.chances(np.where(real, weights[now].sum(axis=2), -30.0))
            state = marked[at[batch]] & real
            wrong = np.where(real, state - chance, 0.0)
            step = np.bincount(now.ravel(), np.repeat(wrong.ravel(), now.shape[2]), BUCKETS) / len(batch) - 1e-6 * weights
            squares += step**2
            weights += rate * step / np.sqrt(squares)
            known = np.array([[(((state[:, :-1] == a) & (state[:, 1:] == b)).sum()) for b in (0, 1)] for a in (0, 1)])
            step = (known - pairs) / len(batch) - 1e-3 * moves
            move_squares += step**2
            moves += 0.1 * step / np.sqrt(move_squares)
    return SpanTagger(weights.astype(np.float32), moves)


def toxic_spans(text: str, chances: np.ndarray) -> list[dict]:
    """Character offsets of the runs of toxic words."""
    spans: list[dict] = []
    before = -2
    wanted = np.flatnonzero(chances >= THRESHOLD)
    places = {i: None for i in wanted.tolist()}
    for i, match in enumerate(_WORD.finditer(text)):
        if i in places:
            if i == before + 1:
                spans[-1]["end"] = match.end()
            else:
                spans.append({"begin": match.start(), "end": match.end()})
            before = i
    return spans


_SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def toxicity_scorer(spark: SparkSession, tagger: SpanTagger):
    """A column function from a text to its ``score``, from 0 to 1, and ``spans``, the
    offending character offsets. Null and wordless texts score 0 without spans."""
    shared = spark.sparkContext.broadcast(tagger)

    @arrow_udf("struct<score: double, spans: array<struct<begin: int, end: int>>>")
    def score(texts: pa.Array) -> pa.Array:
        numbers = Numbering()
        rows = [numbers.of(words_of(text.as_buffer().to_pybytes())) for text in texts]
        lengths = np.array([len(r) for r in rows], np.int64)
        starts, scores, spans = offsets(lengths), np.zeros(len(rows)), [[]] * len(rows)
        if lengths.sum():
            chances = shared.value.token_chances(np.concatenate(rows), list(numbers), lengths)
            full = np.flatnonzero(lengths)
            scores[full] = np.maximum.reduceat(chances, starts[full])
            for i in np.flatnonzero(scores >= THRESHOLD):
                spans[i] = toxic_spans(texts[int(i)].as_py(), chances[starts[i] : starts[i + 1]])
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, _SPANS)], ["score", "spans"])

    return lambda text: score(whole_text(text))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> SpanTagger:
    """Fit the tagger on a bounded sample of the labelled documents, without fold 0."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS, per_class=True)
    sample = sample.toArrow().sort_by([("text", "ascending")])
    return fit_tagger([t.encode() for t in sample["text"].to_pylist()], sample["label"].to_pylist())


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose texts score under the threshold, all columns kept."""
    scorer = toxicity_scorer(docs.sparkSession, learn_toxicity(docs, labels))
    return docs.where(scorer(F.col(text_col))["score"] < THRESHOLD)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, decision and offending offsets of every document."""
    docs = read_table(spark, root, "documents")
    scorer = toxicity_scorer(spark, learn_toxicity(docs, read_table(spark, root, "labels")))
    return docs.select("doc_id", scorer(F.col("text")).alias("toxicity")).select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxicity.spans",
    )
