"""The prefix trie against a dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from sluice.llm.prefix_trie import PACK, RESULT, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(conversations):
    """The expected rows from ``{id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        cost = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * cost + sum(saved[child] for child in children[node])
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


def found(trie):
    assert trie.columns == RESULT
    return sorted((tuple(row) for row in trie.collect()), key=repr)


def invented(seed, size):
    """Made-up chats that branch off each other; some are copies, some are empty."""
    draw, chats = random.Random(seed), {}
    for i in range(size):
        start = chats[draw.choice(list(chats))] if chats and draw.random() < 0.8 else []
        new = [(draw.choice(["user", "assistant"]), draw.choice("abcé") * draw.randint(0, 3)) for _ in range(draw.randint(0, 2))]
        chats[i * 977] = start[: draw.randint(0, 6)] + new
    return chats


@pytest.mark.parametrize("least", [1, 5, 1000])
def test_any_container_size(spark, least):
    chats = invented(least, 300) | {10**7 + i: [("user", "hello"), ("assistant", "yes")] for i in range(3 * PACK)}
    rows = [(i, k, *turn) for i, turns in chats.items() for k, turn in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, least)) == plain_trie(chats)


def test_odd_turns(spark):
    """Nulls, repeated rows, a missing id and columns of the operator's own names."""
    rows = [(1, None, None, "b"), (1, 0, "user", None), (2, 5, "", "b"), (2, 6, "user", ""), (2, 6, "user", ""), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*row, "mine", "mine") for row in rows], SCHEMA + ", path string, head string")
    start = [("", "b"), ("user", "")]
    assert found(prefix_trie(turns)) == plain_trie({1: start, 2: [*start, ("user", "")]})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_one_long_conversation(spark):
    turns = spark.range(5000).selectExpr("7L conv_id", "int(id) turn", "'user' role", "string(id % 3) text")
    rows = found(prefix_trie(turns))
    assert len(rows) == 5001 and {row[5] for row in rows} == {1}
