"""Exact and near copies against brute force."""

import random
import string

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from sluice.llm.components import _stars, components
from sluice.llm.exact_dedup import drop_copies, mark_copies, merge_runs
from sluice.llm.simhash import drop_near_copies, flips, group_near_copies, near_pairs, simhash

from .conftest import ODD_ROWS

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reached(links, nodes):
    """The smallest node that each node is linked to."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_copies_of_odd_rows(odd_docs, no_docs):
    rows = mark_copies(odd_docs).collect()
    texts = {}
    for i, text, _ in ODD_ROWS:
        texts.setdefault((text or "").translate(LOWER), []).append(i)
    sizes = {i: len(group) for group in texts.values() for i in group}
    keeps = {i: max((x for x in group if x is not None), default=None) for group in texts.values() for i in group}
    assert len(rows) == len(ODD_ROWS)
    assert all((r.group_size, r.keep_id) == (sizes[r.row_id], keeps[r.row_id]) for r in rows)
    assert all(r.kept == (r.row_id == r.keep_id) for r in rows)
    assert mark_copies(no_docs).count() == 0


def test_one_of_each_text_stays(odd_docs, no_docs):
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 2, 4, 5, 6, 7]
    assert drop_copies(no_docs).count() == 0


@pytest.mark.parametrize("runs", [1, 2, 9, 70])
def test_merging_any_number_of_runs(spark, runs):
    records = spark.range(500).selectExpr("id", "cast(cast(id % 7 as string) as binary) digest", "1 n_bytes")
    merged = {bytes(r.digest).decode(): (r.keep_id, r.group_size) for r in merge_runs(records, runs, fan=3).collect()}
    assert merged == {str(k): (max(range(k, 500, 7)), len(range(k, 500, 7))) for k in range(7)}


def plain_simhash(text, size=4):
    words = text.translate(LOWER).encode().split()
    spans = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet="aB \n\té", max_size=60))
def test_fingerprint(text):
    assert simhash(text.encode()) == plain_simhash(text)


def test_links_of_fingerprints(spark):
    """Clusters, chains and strangers: the same components as all pairs give."""
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(30):
        at = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 12])):
            prints.add(at)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                at ^= 1 << bit
    signed = [int(x) for x in np.array(sorted(prints), np.uint64).view(np.int64)]
    links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    edges = near_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    found = {r.node: r.root for r in components(edges).collect()}
    assert {x: found.get(x, x) for x in signed} == reached(links, signed)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_values_of_fingerprints_do_not_pass_through_the_driver(spark, tmp_out):
    spark.range(1000).selectExpr("xxhash64(id) fingerprint").write.parquet(f"{tmp_out}/prints")
    assert "Broadcast" not in plan_of(near_pairs(spark.read.parquet(f"{tmp_out}/prints")))


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        near_pairs(spark.createDataFrame([(1,)], "fingerprint long"), 3)
    assert len(flips(32, 2)) == 1 + 32 + 496


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id high", "id - 1 low")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(1, 200)}


def test_components_do_not_pass_through_the_driver(spark, odd_docs):
    edges = spark.range(1, 200).selectExpr("id high", "id - 1 low")
    assert all("Broadcast" not in plan_of(_stars(edges, both_ways)) for both_ways in (True, False))
    assert "Broadcast" not in plan_of(group_near_copies(odd_docs))


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = group_near_copies(odd_docs).collect()
    prints = {i: plain_simhash(text or "") for i, text, _ in ODD_ROWS}
    known = [i for i in prints if i is not None]
    links = [(a, b) for a in known for b in known if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = reached(links, known)
    assert len(rows) == len(ODD_ROWS)
    assert {r.row_id: r.component_id for r in rows if r.row_id} == want
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, *sorted(set(want.values()))]
    assert drop_near_copies(no_docs).count() == 0
