"""Byte-level BPE encoding and decoding with padded numpy matrices.

A split pattern cuts a text into pieces, each encoded on its own. The distinct
pieces of a few megabytes of text are laid out as rows of token ids in matrices, one for
each range of lengths. In every round each row merges its leftmost pair of
lowest rank, found through a hash table of all mergeable pairs, and closes the
gap; rows without a mergeable pair are done and leave the matrix. Pieces longer
than the widest matrix, such as unbroken runs of many thousand letters, go
through a heap of pairs with the same merge order.

Memory follows those pieces, whatever the table's size.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from sluice.llm.gather import Numbering, gather, offsets, slices
from sluice.llm.texts import whole_text
from sluice.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

NO_PAIR = np.iinfo(np.int32).max
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
CELLS = 1 << 20


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(4 * len(merged)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] < 0
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = free & first
            self.keys[slots[put]], self.values[slots[put]] = keys[put], merged[put]
            keys, merged, slots = keys[~put], merged[~put], self._next(slots[~put])

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, which are also the ranks; NO_PAIR where none exists.
        An id below zero is padding."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        seen = self.keys[slots]
        out = np.where(seen == keys, self.values[slots], NO_PAIR)
        out[(left < 0) | (right < 0)] = NO_PAIR
        open_ = np.flatnonzero((seen != keys) & (seen >= 0) & (left >= 0) & (right >= 0))
        while len(open_):
            slots[open_] = self._next(slots[open_])
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (seen >= 0)]
        return out


class BytePairCodec:
    """Encodes pieces by merge ranks and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = offsets(np.array([len(t) for t in tokens]))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and where each piece starts."""
        known = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.ones(len(pieces), np.int64)
        parts, order = [known[known >= 0].astype(np.int32)], [np.flatnonzero(known >= 0)]
        below = 0
        for width in WIDTHS:
            bucket = np.flatnonzero((known < 0) & (sizes > below) & (sizes <= width))
            for at in range(0, len(bucket), CELLS // width):
                rows = bucket[at : at + CELLS // width]
                done, ids, lengths = self._merge_rows([pieces[i] for i in rows], sizes[rows], width)
                counts[rows[done]] = lengths
                parts.append(ids)
                order.append(rows[done])
            below = width
        for i in np.flatnonzero((known < 0) & (sizes > below)):
            ids = self._merge_long(pieces[i])
            counts[i] = len(ids)
            parts.append(np.array(ids, np.int32))
            order.append(np.array([i]))
        made = np.concatenate(order)
        place = np.empty(len(pieces), np.int64)
        place[made] = np.arange(len(made))
        return gather(np.concatenate(parts), offsets(counts[made]), place), offsets(counts)

    def _merge_rows(self, pieces, sizes, width):
        """Merge all rows of one matrix. Returns the row numbers in the order in
        which they were done, their ids in that order, and how many each has."""
        columns = np.arange(width)
        tokens = np.full((len(pieces), width), -1, np.int32)
        tokens[columns < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        found = np.full((len(pieces), width), NO_PAIR, np.int32)
        found[:, :-1] = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(-1, width - 1)
        rows, done, parts, lengths = np.arange(len(pieces)), [], [], []
        while len(rows):
            at = found.argmin(axis=1)
            rank = found[np.arange(len(rows)), at]
            over = rank == NO_PAIR
            if over.any():
                left = tokens[over]
                done.append(rows[over])
                parts.append(left[left >= 0])
                lengths.append((left >= 0).sum(axis=1))
                rows, tokens, found, at, rank = rows[~over], tokens[~over], found[~over], at[~over], rank[~over]
            if not len(rows):
                break
            line = np.arange(len(rows))
            tokens[line, at] = rank
            gap = columns[:-1] > at[:, None]
            tokens[:, :-1] = np.where(gap, tokens[:, 1:], tokens[:, :-1])
            found[:, :-1] = np.where(gap, found[:, 1:], found[:, :-1])
            tokens[:, -1], found[:, -1] = -1, NO_PAIR
            after = np.where(at + 1 < width, tokens[line, np.minimum(at + 1, width - 1)], -1)
            found[line, at] = self.pairs.find(rank, after)
            inner = np.flatnonzero(at > 0)
            found[inner, at[inner] - 1] = self.pairs.find(tokens[inner, at[inner] - 1], rank[inner])
        return np.concatenate(done), np.concatenate(parts), np.concatenate(lengths)

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of (rank, position)."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                rank = self.ranks.get(parts[i] + parts[after[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, len(parts[i]), len(parts[after[i]])))

        heap: list[tuple[int, int, int, int]] = []
        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, size, next_size = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or len(parts[i]) != size or j == len(parts) or len(parts[j]) != next_size:
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[p] for p in parts if p is not None]

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.token_bytes, self.token_starts, ids).tobytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _codec(content: bytes) -> BytePairCodec:
    return BytePairCodec(parse_ranks(content))


def _shared_ranks(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_batch(texts: pa.Array, codec: BytePairCodec, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """The token ids of each text, a few megabytes of text at a time."""
    split, found = regex.compile(pattern).findall, []
    for part in slices(texts):
        numbers = Numbering()
        rows = [numbers.of(split(text.as_py() or "")) for text in part]
        ids, starts = codec.encode_pieces([piece.encode() for piece in numbers])
        found += [gather(ids, starts, row) for row in rows]
    ends = offsets(np.array([len(x) for x in found], np.int64)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))


def decode_batch(ids: pa.Array, codec: BytePairCodec) -> pa.Array:
    """The bytes that each row of ids stands for; null ids give no bytes."""
    rows = (x.values.to_numpy(zero_copy_only=False) if x.is_valid else np.empty(0, np.int32) for x in ids)
    return pa.array((codec.decode(row) for row in rows), pa.binary())


def encoder(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """A column function from a text to its token ids (``array<int>``).

    No special tokens are made; their strings are ordinary text. Null and the
    empty text give no ids.
    """
    ranks = _shared_ranks(spark, rank_file)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, _codec(ranks.value), pattern)

    return encode


def decoder(spark: SparkSession, rank_file: str):
    """A column function from token ids to the bytes they stand for."""
    ranks = _shared_ranks(spark, rank_file)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_batch(ids, _codec(ranks.value))

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids`` and ``decoded``, the bytes decoded from them, to the rows; columns of
    those names are replaced. One function makes both, as Spark would encode a text
    again for a decoder that follows the encoder."""
    ranks = _shared_ranks(docs.sparkSession, rank_file)
    kept = docs.select(*(c for c in docs.columns if c.lower() not in ("ids", "decoded")))
    place = kept.columns.index("text")
    schema = StructType([*kept.schema.fields]).add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())

    def both(batches):
        codec = _codec(ranks.value)
        for batch in batches:
            for part in slices(batch.column(place)):
                own, batch = batch.slice(0, len(part)), batch.slice(len(part))
                ids = encode_batch(part, codec)
                yield pa.RecordBatch.from_arrays([*own.columns, ids, decode_batch(ids, codec)], schema.names)

    return kept.mapInArrow(both, schema)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip(read_table(spark, root, "documents").select("doc_id", "text"), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
