"""Benchmark items inside training documents, found with a BM25 index of the items.

The benchmark is small, the corpus is not; so the items are indexed and every
passage of every document is a query. A term's weight for an item is its BM25
weight divided by the item's score for its own text, so a score is the share of
the item that the passage holds, 1 for a whole copy.

Items are kept in blocks of similar length, with each term's highest weight in a
block. As in block-max WAND, the sum of a passage's highest weights bounds all
scores in a block, and only blocks whose bound reaches the threshold are scored
item by item. No item at or above the threshold is missed.

What is retrieved is then verified: five-word shingles of the question and words
of the answer must be found in the passage, and eight words of the item in a row.
Passages are twice as long as the longest item and overlap by half, so an item never
falls between two. Items under eight words say too little to be told from ordinary
text; they match nothing, and ``untested_items`` lists them.

A large benchmark is dealt into several indexes. Word counts and lengths cover all
items, so an item's score does not hang on the others in its index.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sluice.llm.gather import Numbering, gather, offsets
from sluice.llm.texts import ascii_lower, staged, whole_text
from sluice.sources.tables import read_table

K1, B = 1.2, 0.75
THRESHOLD = 0.5
SHINGLE_WORDS, MIN_OVERLAP = 5, 0.8
#: Words of an item that must stand in a row, and so the fewest of an item.
RUN_WORDS = 8
#: An index has at most so many blocks, and its items about so many bytes of text.
BLOCKS = 64
INDEX_BYTES = 1 << 20
#: Indexes that a task holds at once; more of them take further passes over the texts.
INDEXES_PER_PASS = 16

#: ASCII letters in lower case, digits and all bytes outside ASCII make words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_SENTENCE_END = re.compile(rb"[.!?\n]\s+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set[bytes]:
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """The words of all but the last sentence, and of the last. A question under
    five words, or none, is taken together with its answer."""
    cut = max((m.end() for m in _SENTENCE_END.finditer(text.rstrip())), default=0)
    question, answer = words_of(text[:cut]), words_of(text[cut:])
    return (question, answer) if len(question) >= SHINGLE_WORDS else (question + answer, answer)


class Statistics(NamedTuple):
    """What the weights need to know of all items of a benchmark."""

    n_items: int
    mean_words: float
    longest: int
    items_with: dict[bytes, int]


def statistics_of(items: list[tuple[int, bytes]]) -> Statistics:
    words = [found for _, text in items if len(found := words_of(text)) >= RUN_WORDS]
    lengths = [len(found) for found in words] or [1]
    return Statistics(len(words), sum(lengths) / len(lengths), max(lengths), Counter(word for found in words for word in set(found)))


@dataclass
class ItemIndex:
    """Postings of the items by term, with the highest weight of each block.

    ``statistics`` are those of the whole benchmark, if these are but some of its items.
    """

    items: list[tuple[int, bytes]]
    statistics: Statistics | None = None

    def __post_init__(self):
        known = self.statistics or statistics_of(self.items)
        words = [words_of(text) for _, text in self.items]
        order = sorted((i for i in range(len(words)) if len(words[i]) >= RUN_WORDS), key=lambda i: len(words[i]))
        self.ids = [self.items[i][0] for i in order]
        self.parts = [question_and_answer(self.items[i][1]) for i in order]
        self.rows_of_words = [shingles(words[i], RUN_WORDS) for i in order]
        lengths = np.array([len(words[i]) for i in order], np.int64)
        self.longest = known.longest
        terms = Numbering()
        tokens = np.concatenate([np.empty(0, np.int64), *(terms.of(words[i]) for i in order)]).astype(np.int64)
        self.terms = dict(terms)
        pairs, counts = np.unique(tokens * max(1, len(order)) + np.repeat(np.arange(len(order)), lengths), return_counts=True)
        term, item = np.divmod(pairs, max(1, len(order)))
        items_with = np.fromiter(map(known.items_with.__getitem__, terms), np.int64, len(terms))
        rarity = np.log(1 + (known.n_items - items_with + 0.5) / (items_with + 0.5))
        size = lengths / known.mean_words
        weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * size[item]))
        weight /= np.bincount(item, weight, len(order))[item]
        self.postings, self.weights = item.astype(np.int32), weight.astype(np.float32)
        self.starts = offsets(np.bincount(term, minlength=len(terms)))
        self.block_items = -(-len(order) // BLOCKS) or 1
        self.highest = np.zeros((len(terms) + 1, -(-len(order) // self.block_items)), np.float32)
        np.maximum.at(self.highest, (term, item // self.block_items), self.weights)

    def leaks(self, text: bytes) -> list[dict]:
        """The verified items in a text, each with its best passage's figures."""
        words = words_of(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return []
        # the distinct terms of each half passage
        halves, terms = np.divmod(np.unique(at // self.longest * len(self.highest) + terms[at]), len(self.highest))
        begin = np.concatenate(([0], np.flatnonzero(halves[1:] != halves[:-1]) + 1))
        bounds = np.zeros((halves[-1] + 2, self.highest.shape[1]), np.float32)
        bounds[halves[begin]] = np.add.reduceat(np.take(self.highest, terms, axis=0), begin)
        bounds[:-1] += bounds[1:]
        open_ = bounds >= THRESHOLD
        best: dict[int, dict] = {}
        for half in np.flatnonzero(open_.any(axis=1)):
            first, last = np.searchsorted(halves, (half, half + 2))
            own = np.unique(terms[first:last])
            items, weights = gather(self.postings, self.starts, own), gather(self.weights, self.starts, own)
            inside = open_[half][items // self.block_items]
            scores = np.bincount(items[inside], weights[inside], len(self.ids))
            for item in np.flatnonzero(scores >= THRESHOLD):
                passage = words[half * self.longest : (half + 2) * self.longest]
                found = self.verify(int(item), passage)
                if found and found["question_overlap"] > best.get(item, {"question_overlap": 0})["question_overlap"]:
                    best[item] = {"item_id": self.ids[item], "score": min(1.0, float(scores[item])), **found}
        return list(best.values())

    def verify(self, item: int, passage: list[bytes]) -> dict | None:
        question, answer = self.parts[item]
        if not self.rows_of_words[item] & shingles(passage, RUN_WORDS):
            return None
        wanted = shingles(question)
        held = len(wanted & shingles(passage, min(SHINGLE_WORDS, len(question)))) / len(wanted)
        told = len(set(answer) & set(passage)) / max(1, len(set(answer))) if answer else 1.0
        if held >= MIN_OVERLAP and told >= MIN_OVERLAP:
            return {"question_overlap": held, "answer_overlap": told}
        return None


LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LEAKS = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
    )
)


def _finder(index):
    @arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.leaks(text.as_buffer().to_pybytes()) for text in texts], _LEAKS)

    return find


def _items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, words)`` of the items that have an id."""
    text = whole_text(F.col(text_col))
    words = F.regexp_extract_all(ascii_lower(text), F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"), F.lit(0))
    return items.select(F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("text"), words.alias("words")).where(
        "id is not null"
    )


def untested_items(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words)`` of the items that are too short to be looked for."""
    return _items(items, id_col, text_col).select("id", F.size("words").alias("n_words")).where(F.col("n_words") < RUN_WORDS)


def leak_finders(items: DataFrame, id_col: str = "item_id", text_col: str = "text"):
    """Yield column functions from a text to the array of benchmark items it holds, one
    for each pass over the texts.

    The items are dealt into as many indexes as keep each near ``INDEX_BYTES`` of text,
    and a pass has ``INDEXES_PER_PASS`` of them. So neither the driver nor a task holds a
    large benchmark whole. Items without id or under ``RUN_WORDS`` words match nothing.
    Null and wordless texts hold no items.
    """
    context = items.sparkSession.sparkContext
    kept = _items(items, id_col, text_col).where(F.size("words") >= RUN_WORDS)
    n_words = F.size("words")
    n_items, mean, longest, size = kept.agg(
        F.count("*"), F.avg(n_words), F.max(n_words), F.sum(F.octet_length("text"))
    ).first()
    parts = (size or 0) // INDEX_BYTES + 1
    placed = kept.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))
    words = placed.select("part", F.explode(F.array_distinct("words")).alias("word"))
    found_in = words.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    found_in = staged(found_in, "item-words") if parts > 1 else found_in

    def finder(part: int):
        own = placed.where(F.col("part") == part).select("id", "text").collect()
        counts = {row["word"].encode(): row["n"] for row in found_in.where(F.array_contains("parts", part)).collect()}
        index = ItemIndex(
            sorted((row["id"], bytes(row["text"])) for row in own), Statistics(n_items, mean or 1.0, longest or 1, counts)
        )
        return _finder(context.broadcast(index))

    for first in range(0, parts, INDEXES_PER_PASS):
        finders = [finder(part) for part in range(first, min(parts, first + INDEXES_PER_PASS))]
        yield lambda text, finders=finders: F.concat(*(find(whole_text(text)) for find in finders))


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose texts hold no benchmark item, all columns kept."""
    for done, leaks in enumerate(leak_finders(items)):
        docs = (staged(docs, "without-leaks") if done else docs).where(F.size(leaks(F.col(text_col))) == 0)
    return docs


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each benchmark item found in a text: the text's id, ``item_id``, score and overlaps."""
    found = [docs.select(id_col, F.inline(leaks(F.col(text_col)))) for leaks in leak_finders(items)]
    return reduce(DataFrame.unionByName, found)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, with its score and overlaps."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
