"""Type-2 slowly changing dimension: typed loading, validation, merges and
history checks.

A version is valid over ``[start_date, end_date)``. A merge closes the current
versions of every key named in the change set (their end becomes the run
date when it lies after it) and opens one new version per changed key. Dates
are compared as dates, never as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import DAY_FIRST_DATE, parse_date
from sluice.operators.numbering import number_rows

DIM_COLUMNS = ("idx", "name", "dob", "start_date", "end_date")

# Far end dates of open versions: the usual one, and the one of the
# arrival-order variant.
OPEN_END = dt.date(9999, 12, 31)
ARRIVAL_OPEN_END = dt.date(2099, 12, 10)


def parse_dimension(raw: DataFrame, layout: str = DAY_FIRST_DATE) -> DataFrame:
    """Dimension rows with validity dates parsed (unparseable gives null)."""
    return raw.select(
        F.col("idx").cast("bigint").alias("idx"),
        "name",
        "dob",
        parse_date("start_date", layout).alias("start_date"),
        parse_date("end_date", layout).alias("end_date"),
    )


def validate_dimension(raw: DataFrame, layout: str = DAY_FIRST_DATE) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid typed rows and quarantined original rows
    with a reason. A row is valid when it has a name and both dates parse."""
    start = parse_date("start_date", layout)
    end = parse_date("end_date", layout)
    reason = (
        F.when(F.col("name").isNull(), "missing name")
        .when(start.isNull(), "unparseable start_date")
        .when(end.isNull(), "unparseable end_date")
    )
    checked = raw.withColumns({"_start": start, "_end": end, "reason": reason})
    valid = checked.filter(F.col("reason").isNull()).select(
        F.col("idx").cast("bigint").alias("idx"), "name", "dob",
        F.col("_start").alias("start_date"), F.col("_end").alias("end_date"),
    )
    quarantined = checked.filter(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return valid, quarantined


def latest_changes(changes: DataFrame, key: str = "name", seq: str = "change_seq") -> DataFrame:
    """One change per non-null key: the one with the highest sequence.
    ``max_by`` aggregates map-side, so a key repeated many times costs one
    partial row per task."""
    others = [c for c in changes.columns if c not in (key, seq)]
    latest = (
        changes.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(seq, *others), F.col(seq)).alias("_c"))
    )
    return latest.select(key, *[F.col(f"_c.{c}").alias(c) for c in (seq, *others)])


def _date(value: dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def close_versions(dim: DataFrame, keys: DataFrame, as_of: dt.date, key: str = "name") -> DataFrame:
    """End at ``as_of`` the versions of changed keys that end after it.
    ``keys`` holds each changed key once, so the left join never adds rows;
    null keys never match."""
    marked = dim.join(keys.select(key, F.lit(True).alias("_changed")), key, "left")
    run = _date(as_of)
    end = F.when(F.col("_changed") & (F.col("end_date") > run), run).otherwise(F.col("end_date"))
    return marked.select("idx", key, "dob", "start_date", end.alias("end_date"))


def open_versions(
    kept: DataFrame,
    dim: DataFrame,
    as_of: dt.date,
    order: str,
    open_end: dt.date,
    key: str = "name",
) -> DataFrame:
    """One new version per kept change, numbered after the highest existing
    key (0 for an empty dimension) in ``order``."""
    top = dim.agg(F.coalesce(F.max("idx"), F.lit(0)).cast("bigint").alias("_top"))
    cols = [key, "dob"] + ([order] if order not in (key, "dob") else [])
    numbered = number_rows(kept.select(*cols), [order], "_n")
    # ``top`` is a single row, so broadcasting it is always safe.
    return numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_n")).alias("idx"),
        key,
        "dob",
        _date(as_of).alias("start_date"),
        _date(open_end).alias("end_date"),
    )


def scd2_merge(
    dim: DataFrame,
    changes: DataFrame,
    as_of: dt.date,
    order: str = "name",
    open_end: dt.date = OPEN_END,
    key: str = "name",
    seq: str = "change_seq",
) -> DataFrame:
    """Merge one change set into a typed dimension: close the matched keys'
    versions that end after ``as_of`` and open one version per changed key
    (every change opens one, even with unchanged values; nothing is
    deleted). New keys follow ``order``: the key itself, or the sequence
    column for arrival order."""
    kept = latest_changes(changes.select(key, seq, "dob"), key, seq)
    closed = close_versions(dim.select(*DIM_COLUMNS), kept.select(key), as_of, key)
    opened = open_versions(kept, dim, as_of, order, open_end, key)
    return closed.unionByName(opened)


def replay_change_sets(
    dim: DataFrame,
    changes: DataFrame,
    set_col: str = "batch_date",
    key: str = "name",
    seq: str = "change_seq",
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """The history that merging every change set in ascending ``set_col``
    (each on its own date) produces, computed in one pass.

    Per set, the highest ``seq`` per key is kept. An existing version of a
    key ends at the first set naming the key when it ended later; the
    version a set opens ends at the next set naming its key (``open_end``
    if none); new keys are numbered after the dimension's highest key in
    (set, key) order, which is the numbering successive merges give. The
    per-key window holds one row per change set naming the key.
    """
    kept_cols = [set_col, key, seq, "dob"]
    latest = (
        changes.select(*kept_cols)
        .filter(F.col(key).isNotNull())
        .groupBy(set_col, key)
        .agg(F.max_by(F.struct(seq, "dob"), F.col(seq)).alias("_c"))
        .select(set_col, key, F.col("_c.dob").alias("dob"))
    )
    firsts = latest.groupBy(key).agg(F.min(set_col).alias("_first"))
    base = dim.select(*DIM_COLUMNS).join(firsts, key, "left")
    closed = base.select(
        "idx", key, "dob", "start_date",
        F.when(F.col("end_date") > F.col("_first"), F.col("_first")).otherwise(F.col("end_date")).alias("end_date"),
    )
    nxt = F.lead(set_col).over(Window.partitionBy(key).orderBy(set_col))
    opened = latest.withColumn("_next", nxt)
    top = dim.agg(F.coalesce(F.max("idx"), F.lit(0)).cast("bigint").alias("_top"))
    numbered = number_rows(opened, [set_col, key], "_n")
    new = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_n")).alias("idx"),
        key,
        "dob",
        F.col(set_col).alias("start_date"),
        F.coalesce(F.col("_next"), _date(open_end)).alias("end_date"),
    )
    return closed.unionByName(new)


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The versions valid on ``day``: start_date <= day < end_date. Versions
    with an unknown start or end are not placed on any day."""
    d = _date(day)
    return history.filter((F.col("start_date") <= d) & (d < F.col("end_date")))


def open_version_conflicts(dim: DataFrame, open_from: dt.date = ARRIVAL_OPEN_END) -> DataFrame:
    """Keys with more than one open version (end on or after ``open_from``),
    with their keys ascending. The list holds only a key's open versions."""
    opened = dim.filter(F.col("name").isNotNull() & (F.col("end_date") >= _date(open_from)))
    return (
        opened.groupBy("name")
        .agg(F.count(F.lit(1)).alias("open_versions"), F.sort_array(F.collect_list("idx")).alias("idx_list"))
        .filter(F.col("open_versions") > 1)
    )


def change_set_issues(changes: DataFrame, set_col: str = "batch_date", key: str = "name", seq: str = "change_seq") -> DataFrame:
    """Per change set: keys named more than once (with the change a merge
    keeps) and the number of changes without a key."""
    repeated = (
        changes.filter(F.col(key).isNotNull())
        .groupBy(set_col, key)
        .agg(F.count(F.lit(1)).alias("changes"), F.max(seq).alias("kept_change_seq"))
        .filter(F.col("changes") > 1)
    )
    unnamed = (
        changes.filter(F.col(key).isNull())
        .groupBy(set_col)
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(set_col, F.lit(None).cast("string").alias(key), "changes", F.lit(None).cast("bigint").alias("kept_change_seq"))
    )
    return repeated.unionByName(unnamed)


def repair_history(dimension: DataFrame) -> DataFrame:
    """End each version of a name where the next one starts, if it ends later or never;
    ``repaired`` tells where that changed an end date.

    Versions follow each other by start date, then ``idx``. Rows without a name or a
    start date are no versions and stay as they are. The next version is found by its
    number in one order over all names, so a name with very many versions is spread.
    """
    version = F.col("name").isNotNull() & F.col("start_date").isNotNull()
    placed = number_rows(dimension.where(version), ["name", "start_date", "idx"], "place")
    following = placed.select(
        (F.col("place") - 1).alias("place"), F.col("name").alias("next_name"), F.col("start_date").alias("next_start")
    )
    cut = (F.col("name") == F.col("next_name")) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("next_start")))
    repaired = F.coalesce(cut, F.lit(False))
    versions = placed.join(following, "place", "left").withColumns(
        {"end_date": F.when(repaired, F.col("next_start")).otherwise(F.col("end_date")), "repaired": repaired}
    )
    others = dimension.where(~version).withColumn("repaired", F.lit(False))
    return versions.select(*DIM_COLUMNS, "repaired").unionByName(others.select(*DIM_COLUMNS, "repaired"))


def compact_history(repaired: DataFrame) -> DataFrame:
    """Join successive versions of a name that carry no change; ``versions`` tells how
    many a row stands for.

    A version continues the one before it if it starts where that one ends, with the
    same ``dob``, and ends no earlier than it starts. Rows without a name or a start date
    stay as they are. Versions are numbered in one order over all names: a joined row
    reaches from one that continues nothing to the one before the next such row, so a
    name with very many versions is spread.
    """
    version = F.col("name").isNotNull() & F.col("start_date").isNotNull()
    placed = number_rows(repaired.select(*DIM_COLUMNS).where(version), ["name", "start_date", "idx"], "place")
    before = placed.select(
        (F.col("place") + 1).alias("place"),
        F.struct("name", "dob", "end_date").alias("before"),
    )
    continues = (
        (F.col("name") == F.col("before.name"))
        & (F.col("start_date") == F.col("before.end_date"))
        & F.col("dob").eqNullSafe(F.col("before.dob"))
        & (F.col("end_date") >= F.col("start_date"))
    )
    firsts = placed.join(before, "place", "left").where(~F.coalesce(continues, F.lit(False))).drop("before", "end_date")
    firsts = number_rows(firsts, ["place"], "row_no")
    following = firsts.select((F.col("row_no") - 1).alias("row_no"), (F.col("place") - 1).alias("last_place"))
    total = placed.agg(F.max("place").alias("total"))
    ends = placed.select(F.col("place").alias("last_place"), "end_date")
    joined = (
        firsts.join(following, "row_no", "left")
        .crossJoin(F.broadcast(total))  # one row
        .withColumn("last_place", F.coalesce("last_place", "total"))
        .join(ends, "last_place")
        .select(*DIM_COLUMNS, (F.col("last_place") - F.col("place") + 1).alias("versions"))
    )
    others = repaired.where(~version).select(*DIM_COLUMNS, F.lit(1).cast("long").alias("versions"))
    return joined.unionByName(others)
