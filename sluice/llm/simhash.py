"""Near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a value in the middle,
at most ``r`` bits from each. So if every fingerprint emits all values within
``r`` bits, each linked pair meets at some value; and any two that meet at a
value are linked, so hanging all of them onto the smallest loses no link and
needs no pairs.

The whole ball of radius 2 has 2,081 values. Most fingerprints have no neighbour,
so the ball is grown in two steps. One half of the 64 bits holds at most half of
the differing bits; each fingerprint first emits, for either half, the 33 values
of that half within one bit. Only where two fingerprints meet there does it emit
the rest of its ball: the values of the other half within the bits left over.
The links are those of the whole ball, and no fingerprint emits more values in
the second step than the two balls it belongs to hold.

Equal fingerprints are linked as one from the start, so copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sluice.llm.components import components
from sluice.llm.texts import keep_marked, row_key, spread, staged, whole_text
from sluice.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HALF = 32

BLOCK = 1 << 16


def simhash(text: bytes, size: int = 4) -> int:
    """The 64-bit fingerprint of a text's word shingles, as an unsigned number.

    A-Z are lower-cased and words lie between ASCII white space. A bit is set if
    more than half of the shingle hashes have it. Fewer words than ``size`` make
    one shingle; a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[size - 1 :] if len(words) >= size else ends[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(size: int = SHINGLE_WORDS):
    """A column function from a text's UTF-8 bytes to its fingerprint, as the
    signed long with the same bits."""

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [simhash(text.as_py() or b"", size) for text in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprint


def flips(width: int, most: int, least: int = 0) -> list[int]:
    """All numbers of ``width`` bits with ``least`` to ``most`` bits set."""
    return [sum(1 << i for i in bits) for n in range(least, most + 1) for bits in combinations(range(width), n)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(high, low)`` that link the distinct ``prints (fingerprint)`` at
    ``max_bits`` or fewer differing bits, directly or through others.

    ``max_bits`` is even. Each edge is itself such a link.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that linked fingerprints have a middle")
    radius = max_bits // 2
    reach = -(-radius // 2)
    print_, shift = F.col("fingerprint"), F.col("shift")
    # shift 0: the lower half is varied; 32: the upper half
    first = F.array(*(F.struct(F.lit(s).alias("shift"), F.lit(_signed(m << s)).alias("flip")) for s in (0, HALF) for m in flips(HALF, reach)))
    # few bytes in, many rows out: spread them before, not after
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = prints.repartition(parts).select("fingerprint", F.inline(first)).withColumn(
        "half", F.when(shift == 0, (print_.bitwiseXOR(F.col("flip"))).bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(
            F.shiftrightunsigned(print_.bitwiseXOR(F.col("flip")), HALF)
        )
    )
    shared = near.groupBy("shift", "half").count().where("count > 1").select("shift", "half")
    met = near.join(spread(shared), ["shift", "half"]).select("fingerprint", "shift", "flip")
    rest = F.lit([[_signed(m << (HALF - s)) for m in flips(HALF, radius - used)] for s in (0, HALF) for used in range(reach + 1)])
    case = F.when(shift == 0, 0).otherwise(reach + 1) + F.bit_count("flip") + 1
    middles = met.select("fingerprint", "flip", F.explode(F.element_at(rest, case.cast("int"))).alias("other")).select(
        "fingerprint", print_.bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("other")).alias("middle")
    )
    # at most as many fingerprints as the ball has values meet at one middle
    low = F.min("fingerprint").over(Window.partitionBy("middle"))
    return (
        middles.select(print_.alias("high"), low.alias("low"))
        .where("high > low")
        .distinct()
        .where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_bits)
    )


def group_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: ``row_id, row_hash, fingerprint, component_id, kept``.

    Rows belong to one component if a chain of fingerprints links them, each step
    at ``max_bits`` or fewer differing bits. ``component_id`` is the component's
    smallest id, null only where no row of it has an id. ``kept`` marks the row
    with that id; where rows repeat it, the one with the smallest fingerprint.
    Null texts count as empty; texts without words have the fingerprint zero. An
    empty table gives an empty result; other columns are ignored.
    """
    text = whole_text(F.col(text_col)).cast("binary")
    rows = staged(docs.select(*row_key(id_col, text_col), fingerprints(size)(text).alias("fingerprint")), "fingerprints")
    first = F.struct(F.col("row_id").isNull().alias("no_id"), "row_id", "fingerprint")
    prints = rows.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = components(near_pairs(prints.select("fingerprint"), max_bits))
    rooted = prints.join(spread(roots), prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = staged(rooted, "rooted")  # read twice; and the join below can then split a large component
    best = staged(rooted.groupBy("root").agg(F.min("first").alias("best")), "best")
    chosen = rooted.join(spread(best), "root").select("fingerprint", "best")
    return rows.join(spread(chosen), "fingerprint").select(
        "row_id",
        "row_hash",
        "fingerprint",
        F.col("best.row_id").alias("component_id"),
        (
            F.col("row_id").eqNullSafe(F.col("best.row_id")) & (F.col("fingerprint") == F.col("best.fingerprint"))
        ).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with one row of each component, all columns kept."""
    return keep_marked(docs, group_near_copies(docs, id_col, text_col), id_col, text_col)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the component it belongs to."""
    return group_near_copies(read_table(spark, root, "documents")).select(
        F.col("row_id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
