"""Shared beginnings of conversations, as a burst trie.

Conversations that start with the same turns can share the work on those turns. The
trie has a node for each distinct sequence of first turns and says how much sharing
would save below it.

Every conversation becomes the list of its turns' digests. At first one container
holds all lists. A container of too many bursts: its head becomes a node of the trie
head, and its lists go to new containers by their next turn. What is left are
containers of bounded size, dealt over shards. Each shard sorts its lists and sweeps
over them once, keeping only the open nodes of the current list. The nodes of the trie
head are few, as each stands for many lists; their figures are summed from their
containers.

Equal conversations are packed before any of this: a row stands for up to ``PACK`` of
them, so a conversation with very many copies does not fill a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import staged, whole_text

#: Ids of equal conversations are packed by ranges of so many numbers.
PACK = 4096
#: The fewest lists that make a container burst.
LEAST_LISTS = 64
#: Containers for each shard, at most; a container of more than its share bursts.
CONTAINERS_PER_SHARD = 4

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, cost long, head string, parent_head string"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_TYPES = {"string": pa.string(), "long": pa.int64()}
_NODE = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split(" ") for column in NODE.split(", "))])
NO_ENDS = hashlib.sha256().hexdigest()


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Packed conversations: ``path`` and ``costs`` of their turns in order, ``n`` of
    them, the ``least`` id and all ids joined by commas, one row for each path and
    ``pack`` of ids. A conversation's row holds digests, never its texts."""
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").alias("turn"), digest.alias("digest"), F.octet_length(text).alias("cost"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    lists = (
        rows.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.cost").alias("costs"))
    )
    return (
        lists.groupBy("path", "costs", F.floor(F.col("conv_id") / PACK).alias("pack"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("path", "costs", "pack", F.size("ids").alias("n"), F.col("ids")[0].alias("least"), F.array_join("ids", ",").alias("ids"))
    )


def head_of(depth: Column | int) -> Column:
    """Names the node at this depth on a list's path."""
    return F.md5(F.array_join(F.slice("path", 1, depth), "").cast("binary"))


class Head(NamedTuple):
    """A node of the trie head: its parent there and the cost of its last turn."""

    parent: str | None
    cost: int


def burst(lists: DataFrame, most: int) -> list[dict[str, Head]]:
    """The heads that burst, by depth: nodes that more than ``most`` lists go beyond.

    A depth has fewer of them than there are lists divided by ``most``, which is a
    number of shards and not of rows.
    """
    heads: list[dict[str, Head]] = []
    while True:
        depth = len(heads)
        below = lists.where(F.size("path") > depth)
        parent, cost = F.lit(None).cast("string"), F.lit(0)
        if heads:
            parent, cost = head_of(depth - 1), F.col("costs")[depth - 1]
            below = below.where(parent.isin(*heads[-1]))
        found = (
            below.groupBy(head_of(depth).alias("head"))
            .agg(F.count("*").alias("n"), F.first(parent).alias("parent"), F.first(cost).alias("cost"))
            .where(F.col("n") > most)
            .collect()
        )
        if not found:
            return heads
        heads.append({row["head"]: Head(row["parent"], row["cost"]) for row in found})


@dataclass
class Open:
    """A node whose members are still being read."""

    depth: int
    cost: int
    least: int | None = None
    n: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None
    children: list[dict] = field(default_factory=list)

    def take(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def close(self) -> tuple[dict, list[dict]]:
        """The node's row, and those of its children, which now know their parent."""
        for child in self.children:
            child["parent_conv_id"] = self.least
        row = {
            "conv_id": self.least,
            "depth": self.depth,
            "n_convs": self.n,
            "n_children": len(self.children),
            "n_leaves": self.leaves or 1,
            "saved_tokens": self.saved + (self.n - 1) * self.cost,
            "ends_sha256": self.ends.hexdigest() if self.ends else NO_ENDS,
            "cost": self.cost,
        }
        return row, self.children


def sweep(lists: Iterator[dict]) -> Iterator[dict]:
    """The nodes of sorted lists, from each container's top node (at depth ``top``) down.
    The top node's row names its own head and its parent's."""
    stack: list[Open] = []
    path: list[str] = []
    top, heads = -1, ("", "")

    def close(depth: int) -> Iterator[dict]:
        while stack and stack[-1].depth > depth:
            node = stack.pop()
            row, children = node.close()
            yield from children
            if stack:
                stack[-1].children.append(row)
                stack[-1].take(node.n, node.least)
                stack[-1].leaves += row["n_leaves"]
                stack[-1].saved += row["saved_tokens"]
            else:
                yield row | {"head": heads[0], "parent_head": heads[1]}

    for row in lists:
        common = 0
        for ours, theirs in zip(path, row["path"]):
            if ours != theirs:
                break
            common += 1
        if row["top"] != top or common < top:
            yield from close(-1)
            top, heads, common = row["top"], (row["head"], row["parent_head"]), row["top"] - 1
        yield from close(common)
        path = row["path"]
        for depth in range(common + 1, len(path) + 1):
            stack.append(Open(depth, row["costs"][depth - 1] if depth else 0))
        stack[-1].take(row["n"], row["least"])
        if stack[-1].ends is None:
            stack[-1].ends = hashlib.sha256(row["ids"].encode())
        else:
            stack[-1].ends.update(b"," + row["ids"].encode())
    yield from close(-1)


def _sweep_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    for node in sweep(row for batch in batches for row in batch.to_pylist()):
        rows.append(node)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_pylist(rows, _NODE)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _NODE)


def _head_nodes(heads: list[dict[str, Head]], tops: DataFrame) -> list[tuple]:
    """The nodes of the trie head, summed from the containers and heads right below
    them, deepest first."""
    own = F.col("ends_at").isNotNull()
    sums = {
        row["head"]: row.asDict()
        for row in tops.groupBy(F.coalesce("ends_at", "parent_head").alias("head"))
        .agg(
            F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.count_if(~own).alias("n_children"),
            F.sum(F.when(own, 0).otherwise(F.col("n_leaves"))).alias("n_leaves"),
            F.sum(F.when(own, 0).otherwise(F.col("saved_tokens"))).alias("saved_tokens"),
            F.max(F.when(own, F.col("ends_sha256"))).alias("ends_sha256"),
        )
        .collect()
    }
    for depth in range(len(heads) - 1, -1, -1):
        for name, head in heads[depth].items():
            node = sums[name]
            node["depth"], node["ends_sha256"] = depth, node["ends_sha256"] or NO_ENDS
            node["saved_tokens"] += (node["n_convs"] - 1) * head.cost
            if depth:
                empty = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), 0)
                above = sums.setdefault(head.parent, empty | {"conv_id": node["conv_id"], "ends_sha256": None})
                above["conv_id"] = min(above["conv_id"], node["conv_id"])
                above["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    above[total] += node[total]
    parents = {name: head.parent for level in heads for name, head in level.items()}
    for name, parent in parents.items():
        sums[name]["parent_conv_id"] = sums[parent]["conv_id"] if parent else None
    return [(name, *[sums[name][column] for column in RESULT]) for name in parents]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, least_lists: int = LEAST_LISTS) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns (conv_id, turn, role,
    text)``, the empty one included; other columns are not read.

    ``conv_id`` is the smallest id among the ``n_convs`` conversations that start so,
    ``parent_conv_id`` that of the sequence without its last turn (null at the root),
    and ``depth`` the number of turns. ``n_leaves`` counts the nodes without children
    below and including this one. ``saved_tokens`` is what sharing these turns saves:
    for each node below and including this one, the bytes of its last text once for
    every conversation but the first. ``ends_sha256`` digests the sorted, comma-joined
    ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, then by content. A null role or text is
    empty; repeated rows are turns of their own. Rows without conversation id are left
    out. ``conversations (conv_id)`` adds ids that may have no turns. Without any
    conversation there is no node.
    """
    spark = turns.sparkSession
    lists = staged(turn_lists(turns, conversations), "turn-lists")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    heads = burst(lists, max(least_lists, lists.count() // (shards * CONTAINERS_PER_SHARD)))
    top = F.lit(0)
    for depth, level in enumerate(heads):
        top += F.when((F.size("path") > depth) & head_of(depth).isin(*level), 1).otherwise(0)
    placed = lists.withColumn("top", top).withColumns(
        {"head": head_of(F.col("top")), "parent_head": F.when(F.col("top") > 0, head_of(F.col("top") - 1))}
    )
    nodes = staged(
        placed.repartition("head").sortWithinPartitions("path", "pack").mapInArrow(_sweep_shard, NODE), "trie-nodes"
    )
    if not heads:
        return nodes.select(*RESULT)
    names = [name for level in heads for name in level]
    tops = nodes.where(F.col("head").isNotNull()).withColumn("ends_at", F.when(F.col("head").isin(*names), F.col("head")))
    head_schema = "head string, " + ", ".join(column for column in NODE.split(", ") if column.split(" ")[0] in RESULT)
    above = spark.createDataFrame(_head_nodes(heads, tops), head_schema)
    # One row for each node of the trie head: their number is bounded by the shards.
    parents = F.broadcast(above.select(F.col("head").alias("parent_head"), F.col("conv_id").alias("above_id")))
    below = tops.where(F.col("ends_at").isNull()).join(parents, "parent_head").withColumn("parent_conv_id", F.col("above_id"))
    return nodes.where(F.col("head").isNull()).select(*RESULT).unionByName(below.select(*RESULT)).unionByName(above.select(*RESULT))
