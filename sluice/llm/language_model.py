"""Text probability under a bigram model with Katz back-off.

A word pair seen often enough has its Good-Turing discounted share of the word
before it; any other pair backs off to the second word's own probability, times a
weight that makes the probabilities after each word sum to one. As Katz proposes,
pairs seen once count as unseen. Each text ends with an end token, which also
stands before the first word.

Every word has its own probability. Words never seen share that of the words seen
once, split evenly over an estimate of how many there are.

The most frequent words, up to ``MAX_WORDS``, go to every task, and so do the most
frequent pairs, up to ``MAX_PAIRS``; so no frequent word or pair gathers in one
task. Rarer words and pairs have no bound: they lie in Parquet tables and are
joined. Both sizes only decide where a figure is found, not what it is.

A task adds up what each text has if all its rarer words are unseen and no pair is
counted. The join then adds, for each rarer word and counted pair, the difference
that it makes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sluice.llm.gather import offsets, slices
from sluice.llm.labelled import fold
from sluice.llm.texts import staged, whole_text
from sluice.sources.tables import read_table

WORD_BITS = 20
MAX_WORDS, MAX_PAIRS = (1 << WORD_BITS) - 2, 1 << 20
MIN_PAIR_COUNT, GOOD_TURING_UPTO = 2, 5
#: Text that a task works on at a time; its tokens take some thirty times the room.
SLICE_BYTES = 4 << 20
#: Words are known by 62 bits of their hash. Above them is the end token, and
#: above all pairs are the keys of whole texts; rare words have negative keys.
HASH_MASK, END = (1 << 62) - 1, 1 << 62
#: Pairs with a rare word have keys of 61 mixed bits, above those of other pairs.
RARE_PAIR, MIXER = 1 << 61, 0x1E3779B97F4A7C15
#: Blocks of 64 bits that tell which rare words may have been seen more than once.
BLOCKS = 1 << 20


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct words, the end token first; the tokens of all
    texts as numbers of these; and where each text starts."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    coded = pieces.flatten().dictionary_encode()
    words = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) & np.uint64(HASH_MASK)
    ends = np.cumsum(pc.list_value_length(pieces).to_numpy())
    tokens = np.insert(coded.indices.to_numpy() + np.int32(1), ends, 0)
    # white space at either end of a text leaves an empty piece there, which is no word
    blank = coded.dictionary.index("").as_py() + 1
    if blank:
        tokens = tokens[tokens != blank]
    return np.append(END, hashes.astype(np.int64)), tokens, np.append(0, np.flatnonzero(tokens == 0) + 1)


def discounts(counts_of_counts: dict[int, int], upto: int = GOOD_TURING_UPTO) -> np.ndarray:
    """Katz's discount for each count up to ``upto``, 1 beyond. Where the counts of
    counts are too few for Good-Turing, three quarters are taken off the count."""
    n = counts_of_counts
    kept = np.ones(upto + 2)
    most = (upto + 1) * n.get(upto + 1, 0) / max(1, n.get(1, 0))
    for r in range(1, upto + 1):
        turing = (r + 1) * n.get(r + 1, 0) / max(1, n.get(r, 0)) / r
        share = (turing - most) / (1 - most) if most < 1 else 0
        kept[r] = share if 0 < share < 1 else (r - 0.75) / r
    return kept


@dataclass
class BackoffModel:
    """What the model keeps by word, and the most frequent pairs.

    A word's number is its place in ``words``, sorted hashes; then come the number
    of all words that are rare or unseen, and the end token.
    """

    words: np.ndarray
    counts: np.ndarray
    total: int
    types: int
    singles: int
    doubles: int
    repeated: np.ndarray
    rates: np.ndarray | None = None
    weights: np.ndarray | None = None
    pairs: np.ndarray | None = None
    gains: np.ndarray | None = None

    def __post_init__(self):
        self.rare, self.end = len(self.words), len(self.words) + 1
        # the chance of words never seen is that of words seen once
        shares = self.counts.astype(float)
        shares[self.rare] = self.singles + 1
        shares[self.end] = max(1, shares[self.end])
        self.mass = self.total - self.counts[self.end] + shares[self.end] + shares[self.rare]
        self.chances = shares / self.mass
        # Chao's estimate, but no unseen word is likelier than one seen once
        self.unseen_types = max(self.singles + 1, self.singles * (self.singles - 1) / (2 * (self.doubles + 1)))
        self.weights = np.zeros(len(shares)) if self.weights is None else self.weights

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not self.rare:
            return np.where(hashes == END, self.end, self.rare)
        at = np.minimum(np.searchsorted(self.words, hashes), self.rare - 1)
        return np.where(hashes == END, self.end, np.where(self.words[at] == hashes, at, self.rare))

    def pair_keys(self, tokens: np.ndarray) -> np.ndarray:
        before = np.roll(tokens, 1)
        before[:1] = self.end
        return before.astype(np.int64) << WORD_BITS | tokens

    def rare_pairs(self, hashes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which pairs of the tokens, numbers of ``hashes``, have a rare word; and the
        places of those that can have been seen more than once, as their words have;
        and the keys of the hashes: a rare word's own, or the word's number."""
        numbers = self.numbers(hashes)
        rare = numbers == self.rare
        repeated = ~rare | (self.repeated[(hashes >> 6) % BLOCKS] >> (hashes & 63) & 1 > 0)
        either = rare[tokens] | rare[np.roll(tokens, 1)]
        can = either & repeated[tokens] & repeated[np.roll(tokens, 1)]
        return either, np.flatnonzero(can), np.where(rare, -hashes - 1, numbers)

    def discounted(self, n: np.ndarray) -> np.ndarray:
        return n * self.rates[np.minimum(n, len(self.rates) - 1)]

    def shares(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Discounted shares of pairs among those with the same first word. One is
        added to the first word's count, so that some probability is always left."""
        return self.discounted(n) / (self.counts[pairs >> WORD_BITS] + 1)

    def backed_off(self, pairs: np.ndarray) -> np.ndarray:
        """log10 of the probability of pairs that count as unseen."""
        score = self.chances[pairs & ((1 << WORD_BITS) - 1)]
        np.log10(score, out=score)
        score += self.weights[pairs >> WORD_BITS]
        return score

    def gain(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a pair's own count adds to log10 of its backed-off probability."""
        return np.log10(self.shares(pairs, n)) - self.backed_off(pairs)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.types + 1)))


def mixed_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The keys of pairs with a rare word, from the keys of their words."""
    return (before * np.int64(MIXER) + word) & (RARE_PAIR - 1) | RARE_PAIR


def pair_ids(pair: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for each pair: that of two frequent words, or of the keys of both."""
    return np.where((pair < 0) | (word < 0), mixed_keys(pair, word), pair)


def _cutoff(histogram: list[tuple[int, int]], most: int) -> int:
    """The smallest count such that at most ``most`` keys have it or more."""
    kept, cut = 0, 1 << 62
    for n, keys in sorted(histogram, reverse=True):
        kept += keys
        if kept > most:
            break
        cut = n
    return cut


def _histogram(table: DataFrame) -> list[tuple[int, int]]:
    return [tuple(row) for row in table.groupBy("n").count().collect()]


def _counted(texts: DataFrame, keys, *names: str) -> DataFrame:
    """Sum the counts that ``keys`` finds in a few texts at a time."""

    def count(batches):
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in keys(part)], [*names, "n"])

    schema = ", ".join(f"{name} long" for name in (*names, "n"))
    return texts.mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def _dealt_pairs(texts: DataFrame, keys, groups: int) -> DataFrame:
    """The pairs that ``keys`` finds in a few texts at a time, as arrays: a row for
    each group, which a pair's keys decide on."""

    def deal(batches):
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                pair, word, n = keys(part)
                group = (pair_ids(pair, word) % groups).astype(np.min_scalar_type(groups))
                order = np.argsort(group, kind="stable")
                starts = pa.array(offsets(np.bincount(group, minlength=groups)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x[order])) for x in (pair, word, n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(groups)), *lists], ["group", "pair", "word", "n"])

    return texts.mapInArrow(deal, "group long, pair array<long>, word array<long>, n array<int>")


def _often_seen(group: pa.Table) -> pa.Table:
    """``pair, word, n`` of a group's pairs that count."""
    pair, word, n = (pc.list_flatten(group[name]).to_numpy() for name in ("pair", "word", "n"))
    ids = pair_ids(pair, word)
    order = np.argsort(ids)
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
    sums = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else n.astype(np.int64)
    often = sums >= MIN_PAIR_COUNT
    kept = order[first[often]]
    return pa.table({"pair": pair[kept], "word": word[kept], "n": sums[often]})


def _counted_pairs(texts: DataFrame, keys, tokens: int) -> DataFrame:
    """``pair, word, n`` of all pairs that count. Most pairs occur once; they never
    become rows, but are added up in groups of about a million at most."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # odd, so that both words of a pair decide on its group
    groups = max(4 * partitions, tokens >> 20) | 1
    return _dealt_pairs(texts, keys, groups).groupBy("group").applyInArrow(_often_seen, "pair long, word long, n long")


def _repeated(rare: DataFrame) -> np.ndarray:
    """A bit for each rare word seen more than once. Words can share a bit."""
    bit = F.expr("shiftleft(1L, cast(word & 63 as int))")
    block = F.shiftright("word", 6) % BLOCKS
    rows = rare.where("n > 1").groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(BLOCKS, np.int64)
    bits[rows["block"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _weigh(shared: Broadcast, pairs: DataFrame, rare_pairs: DataFrame) -> np.ndarray:
    """log10 of the back-off weight after each word: the probability that its counted
    pairs leave, over what their second words have by themselves."""
    model = shared.value

    def held(batches):
        own = shared.value
        for batch in batches:
            pair, n = (batch.column(i).to_numpy() for i in (0, 1))
            before, at = np.unique(pair >> WORD_BITS, return_inverse=True)
            sums = np.bincount(at, own.discounted(n)), np.bincount(at, own.chances[pair & ((1 << WORD_BITS) - 1)])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (before, *sums)], ["before", "held", "backed"])

    sums = pairs.select("pair", "n").mapInArrow(held, "before long, held double, backed double")
    sums = sums.union(rare_pairs.where("before >= 0").select("before", "held", "chance")).groupBy("before")
    rows = sums.agg(F.sum("held").alias("held"), F.sum("backed").alias("backed")).toArrow()
    before, weights = rows["before"].to_numpy(), np.zeros(len(model.counts))
    left = np.maximum(1 - rows["backed"].to_numpy(), 1e-12)
    weights[before] = np.log10((1 - rows["held"].to_numpy() / (model.counts[before] + 1)) / left)
    return weights


def _with_chances(shared: Broadcast, pairs: DataFrame, rare: DataFrame) -> DataFrame:
    """Counted pairs with a rare word: ``key, before, held, chance``, the discounted
    count and the second word's own probability."""

    def weighed(batches):
        own = shared.value
        for batch in batches:
            before, word, n, seen = (batch.column(i).to_numpy() for i in range(4))
            chance = np.where(word < 0, seen / own.mass, own.chances[np.maximum(word, 0)])
            columns = mixed_keys(before, word), before, own.discounted(n), chance
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "before", "held", "chance"])

    # frequent words are not looked up: their pairs are spread by keys that no rare word has
    spread = F.xxhash64("pair", "word").bitwiseAND(F.lit(HASH_MASK))
    sought = pairs.withColumn("sought", F.when(F.col("word") < 0, F.col("word")).otherwise(spread))
    seen = rare.where("n > 1").select((-F.col("word") - 1).alias("sought"), F.col("n").alias("seen"))
    joined = sought.join(seen, "sought", "left").select("pair", "word", "n", F.coalesce("seen", F.lit(0).cast("long")))
    return joined.mapInArrow(weighed, "key long, before long, held double, chance double")


def _rare_rows(model: BackoffModel, rare: DataFrame, pairs: DataFrame) -> DataFrame:
    """What each rare word adds to a text, and each counted pair that starts with one."""
    after = pairs.where("before < 0").groupBy((-F.col("before") - 1).alias("word"))
    after = after.agg(
        F.sum("held").alias("held"), F.sum("chance").alias("backed"), F.collect_list(F.struct("key", "held", "chance")).alias("pairs")
    )
    left = (1 - F.col("held") / (F.col("n") + 1)) / F.greatest(1 - F.col("backed"), F.lit(1e-12))
    words = rare.join(after, "word", "left").withColumn("weight", F.coalesce(F.log10(left), F.lit(0.0)))
    unseen = float(model.chances[model.rare] / model.unseen_types)

    def row(key: Column, known: int, base: Column, gain: Column) -> Column:
        return F.struct(key.alias("key"), F.lit(known).alias("known"), base.alias("base"), gain.alias("gain"))

    own = row(-F.col("word") - 1, 1, F.log10(2 * F.col("n") + 1), F.log10(F.col("n") / F.lit(float(model.mass)) / F.lit(unseen)) + F.col("weight"))
    counted = F.transform(
        F.coalesce("pairs", F.array()),
        lambda p: row(p["key"], 0, F.lit(0.0), F.log10(p["held"] / (F.col("n") + 1) / p["chance"]) - F.col("weight")),
    )
    return words.select(F.inline(F.concat(F.array(own), counted)))


@dataclass
class KatzTables:
    """The model, and a table of what each word or pair that it does not hold adds to
    a text: ``key, known, base, gain``."""

    model: BackoffModel
    rest: DataFrame


def learn_language(texts: DataFrame, max_words: int = MAX_WORDS, max_pairs: int = MAX_PAIRS) -> KatzTables:
    """Count words and pairs over all rows of ``texts (text binary)``.

    ``max_words`` and ``max_pairs`` only decide what is scored without a join.
    """
    sc = texts.sparkSession.sparkContext

    def words(part: pa.Array):
        hashes, tokens, _ = read_tokens(part)
        return hashes, np.bincount(tokens, minlength=len(hashes))

    counted = staged(_counted(texts, words, "word").where("n > 0"), "word-counts")
    histogram = _histogram(counted.where(F.col("word") != END))
    cut = _cutoff(histogram, max_words)
    kept = counted.where((F.col("n") >= cut) | (F.col("word") == END)).toArrow().sort_by("word")
    rare = counted.where((F.col("n") < cut) & (F.col("word") != END))
    hashes, counts = kept["word"].to_numpy(), kept["n"].to_numpy()
    ends = int(counts[hashes == END].sum())
    model = BackoffModel(
        words=hashes[hashes != END],
        counts=np.concatenate([counts[hashes != END], [0, ends]]),
        total=sum(n * keys for n, keys in histogram) + ends,
        types=sum(keys for _, keys in histogram) + (ends > 0),
        singles=dict(histogram).get(1, 0),
        doubles=dict(histogram).get(2, 0),
        repeated=_repeated(rare),
    )
    counting = sc.broadcast(model)

    def pair_counts(part: pa.Array):
        """Pairs of frequent words by one key, and 0; others by the keys of both words,
        at least one of them negative."""
        hashes, tokens, _ = read_tokens(part)
        own = counting.value
        either, can, keys = own.rare_pairs(hashes, tokens)
        pairs, n = np.unique(own.pair_keys(own.numbers(hashes)[tokens])[~either], return_counts=True)
        others, m = np.unique(np.roll(tokens, 1)[can].astype(np.int64) << 32 | tokens[can], return_counts=True)
        before, word = keys[others >> 32], keys[others & 0xFFFFFFFF]
        return np.append(pairs, before), np.append(np.zeros_like(pairs), word), np.append(n, m)

    pairs = staged(_counted_pairs(texts, pair_counts, model.total), "pair-counts")
    histogram = _histogram(pairs)
    once = model.total - sum(n * keys for n, keys in histogram)
    model.rates = discounts(dict(histogram) | {1: once})
    counting.unpersist()
    has_rare = (F.col("pair") < 0) | (F.col("word") < 0)
    shared = sc.broadcast(model)
    rare_pairs = staged(_with_chances(shared, pairs.where(has_rare), rare), "rare-pairs")
    pairs = pairs.where(~has_rare)
    model.weights = _weigh(shared, pairs, rare_pairs)
    pair_cut = _cutoff(_histogram(pairs), max_pairs)
    frequent = pairs.where(F.col("n") >= pair_cut).toArrow().sort_by("pair")
    model.pairs = frequent["pair"].to_numpy()
    model.gains = model.gain(model.pairs, frequent["n"].to_numpy())
    ready = sc.broadcast(model)

    @arrow_udf("double")
    def gain(pair: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(ready.value.gain(pair.to_numpy(), n.to_numpy()))

    @arrow_udf("double")
    def rare_gain(before: pa.Array, held: pa.Array, chance: pa.Array) -> pa.Array:
        own, at = ready.value, before.to_numpy()
        return pa.array(np.log10(held.to_numpy() / (own.counts[at] + 1) / chance.to_numpy()) - own.weights[at])

    def rows(pairs: DataFrame, key: str, gain: Column) -> DataFrame:
        return pairs.select(F.col(key).alias("key"), F.lit(0).alias("known"), F.lit(0.0).alias("base"), gain.alias("gain"))

    rest = rows(pairs.where(F.col("n") < pair_cut), "pair", gain("pair", "n"))
    rest = rest.union(rows(rare_pairs.where("before >= 0"), "key", rare_gain("before", "held", "chance")))
    return KatzTables(model, rest.union(_rare_rows(model, rare, rare_pairs)))


_TEXT = {"id": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
#: Texts of a batch are numbered in so many bits, below the key of a pair.
_TEXT_BITS = 64 - 2 * WORD_BITS
_PARTS = "row long, key long, n int, text struct<id long, known long, base double, score double>"


def score_texts(docs: DataFrame, tables: KatzTables, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``id, n_tokens, n_known, base_score, score``.

    ``score`` is log10 of the text's probability and ``base_score`` the same under
    smoothed word counts alone. Null counts as empty, which has its end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables.model)

    def parts(batches):
        model, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            ids = batch.column(0)
            for texts in slices(batch.column(1), SLICE_BYTES):
                hashes, tokens, starts = read_tokens(texts)
                before = np.roll(tokens, 1)
                numbers = model.numbers(hashes)
                seen, rare = model.counts[numbers], numbers == model.rare
                # what each distinct word adds by itself, and as the word before
                own = np.log10(model.chances[numbers]) - rare * np.log10(model.unseen_types)
                score = own[tokens] + model.weights[numbers][before]
                sums = [np.add.reduceat(x, starts[:-1]) for x in ((seen > 0).astype(np.int64)[tokens], model.base(seen)[tokens], score)]
                text = np.repeat(np.arange(len(texts)), np.diff(starts))
                either, can, keys = model.rare_pairs(hashes, tokens)
                # each text's pairs of frequent words, in the order of the pairs
                pairs = model.pair_keys(numbers[tokens])[~either].astype(np.uint64)
                held, n = np.unique(pairs << _TEXT_BITS | text[~either].astype(np.uint64), return_counts=True)
                pairs, of = (held >> _TEXT_BITS).astype(np.int64), (held & ((1 << _TEXT_BITS) - 1)).astype(np.int64)
                if len(model.pairs):
                    at = np.minimum(np.searchsorted(model.pairs, pairs), len(model.pairs) - 1)
                    found = model.pairs[at] == pairs
                    sums[2] += np.bincount(of[found], n[found] * model.gains[at[found]], len(texts))
                    pairs, of, n = pairs[~found], of[~found], n[~found]
                rows = row + np.arange(len(texts))
                yield _rows(rows, END + rows, np.diff(starts), ids.slice(0, len(texts)), *sums)
                # what the model does not hold: other pairs, and rare words
                yield _rows(rows[of], pairs, n)
                yield _rows(rows[text[can]], mixed_keys(keys[before[can]], keys[tokens[can]]), np.ones(len(can)))
                alone = rare[tokens]
                held, n = np.unique(text[alone] << 32 | tokens[alone], return_counts=True)
                yield _rows(rows[held >> 32], -hashes[held & 0xFFFFFFFF] - 1, n)
                ids, row = ids.slice(len(texts)), row + len(texts)

    def _rows(rows, keys, n, *text):
        fields = [pa.array(x, kind) if isinstance(x, np.ndarray) else x.cast(kind) for x, kind in zip(text, _TEXT.values())]
        own = pa.StructArray.from_arrays(fields, [*_TEXT]) if text else pa.nulls(len(rows), pa.struct(_TEXT))
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys), pa.array(n.astype(np.int32)), own], ["row", "key", "n", "text"])

    source = docs.select(F.col(id_col).cast("long"), whole_text(F.col(text_col)).cast("binary"))
    rest = tables.rest.toDF("key", "more_known", "more_base", "gain")

    def summed(own: str, more: str):
        return F.sum(F.coalesce(f"text.{own}", F.col("n") * F.col(more)))

    return (
        source.mapInArrow(parts, _PARTS)
        .join(rest, "key", "left")
        .where(F.col("text").isNotNull() | F.col("gain").isNotNull())
        .groupBy("row")
        .agg(
            F.max("text.id").alias("id"),
            F.sum(F.when(F.col("text").isNotNull(), F.col("n"))).alias("n_tokens"),
            summed("known", "more_known").alias("n_known"),
            summed("base", "more_base").alias("base_score"),
            summed("score", "gain").alias("score"),
        )
        .drop("row")
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, learned from all folds but one."""
    docs = read_table(spark, root, "documents")
    held_out = fold() == 1
    tables = learn_language(docs.where(~held_out).select(whole_text(F.col("text")).cast("binary").alias("text")))
    return score_texts(docs, tables).select(
        F.col("id").alias("doc_id"),
        (fold("id") == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tables.model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
