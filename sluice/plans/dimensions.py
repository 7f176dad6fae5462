"""Person dimension jobs: validation, type-2 merges (one set, arrival order,
SQL, successive sets) and history checks."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import format_date
from sluice.operators import dimensions as D
from sluice.operators.numbering import number_rows
from sluice.session import scratch_dir
from sluice.sources.csv import write_csv
from sluice.sources.tables import read_table

log = logging.getLogger(__name__)

# Run date of the single-set merges over the whole change table.
AS_OF = dt.date(2024, 6, 30)


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_dim")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_updates")


def validate_person_dim(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = D.validate_dimension(_dim(spark, root))
    return valid


def validate_person_dim_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Write valid typed rows and quarantined original rows (with a reason)
    under ``out_dir`` (a new folder) and report both counts."""
    valid, quarantined = D.validate_dimension(_dim(spark, root))
    valid.write.mode("errorifexists").parquet(f"{out_dir}/valid")
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return {
        "valid": spark.read.parquet(f"{out_dir}/valid").count(),
        "quarantined": spark.read.parquet(f"{out_dir}/quarantine").count(),
    }


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """All change rows as one set, new keys in name order."""
    return D.scd2_merge(D.parse_dimension(_dim(spark, root)), _changes(spark, root), AS_OF)


def scd2_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """All change rows as one set, new keys in arrival order, open versions
    ending on the far date of this variant."""
    return D.scd2_merge(
        D.parse_dimension(_dim(spark, root)), _changes(spark, root), AS_OF,
        order="change_seq", open_end=D.ARRIVAL_OPEN_END,
    )


def export_history(history: DataFrame, path: str) -> None:
    """Write a merged history as headed CSV with dd-MM-yyyy dates to a new
    location (never over the input)."""
    write_csv(
        history.withColumns({"start_date": format_date("start_date"), "end_date": format_date("end_date")}),
        path,
    )


def merge_statement() -> str:
    return resources.files("sluice.plans").joinpath("scd2_merge_statement.sql").read_text("utf-8")


def merge_sql(
    spark: SparkSession,
    raw_dim: DataFrame,
    changes: DataFrame,
    as_of: dt.date,
    open_end: dt.date = D.OPEN_END,
) -> DataFrame:
    """The merge as one parameterised SQL query over three views: the
    dimension (rows as loaded, text dates), the changes, and the change
    order (each non-null changed key with its rank by code point, numbered
    without a single-task window). View names are unique to the call."""
    tag = uuid.uuid4().hex[:12]
    views = {"dimension": f"dimension_{tag}", "changes": f"changes_{tag}", "change_order": f"change_order_{tag}"}
    raw_dim.createOrReplaceTempView(views["dimension"])
    changes.createOrReplaceTempView(views["changes"])
    keys = changes.filter(F.col("name").isNotNull()).select("name").distinct()
    number_rows(keys, ["name"], "key_no").createOrReplaceTempView(views["change_order"])
    return spark.sql(merge_statement(), args={"as_of": as_of, "open_end": open_end, **views})


def scd2_merge_sql(spark: SparkSession, root: str) -> DataFrame:
    return merge_sql(spark, _dim(spark, root), _changes(spark, root), AS_OF)


def successive_merges(
    spark: SparkSession,
    dim: DataFrame,
    changes: DataFrame,
    out_root: str,
    set_col: str = "batch_date",
) -> DataFrame:
    """Apply the change sets in ascending ``set_col``, each on its own run
    date, each merge reading the previous one's output. Every intermediate
    history is written to ``out_root/<set>``; a set whose folder is complete
    is skipped, so a rerun with the same ``out_root`` resumes after a stop.

    The list of set dates is the only thing brought to the driver: one value
    per change set.
    """
    issues = D.change_set_issues(changes, set_col).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("changes"), F.lit(0)).alias("changes")
    ).collect()[0]
    if issues["n"]:
        log.warning(
            "change sets hold %d repeated or unnamed keys (%d changes); the highest sequence per key is kept "
            "and unnamed changes are ignored", issues["n"], issues["changes"],
        )
    sets = [r[0] for r in changes.select(set_col).distinct().orderBy(set_col).collect()]
    current = dim
    for day in sets:
        path = f"{out_root}/{set_col}={day.isoformat()}"
        if not _is_complete(spark, path):
            merged = D.scd2_merge(current, changes.filter(F.col(set_col) == F.lit(day)), day)
            merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    return current


def scd2_successive_merges(spark: SparkSession, root: str) -> DataFrame:
    return successive_merges(
        spark, D.parse_dimension(_dim(spark, root)), _changes(spark, root), scratch_dir(spark, "scd2-history")
    )


# Day the point-in-time view is taken on: inside the span of the change sets.
POINT_IN_TIME = dt.date(2024, 6, 25)


def scd2_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """The person dimension as it stood on POINT_IN_TIME, read from the
    history that applying every change set in turn builds."""
    history = D.replay_change_sets(D.parse_dimension(_dim(spark, root)), _changes(spark, root))
    return D.as_of(history, POINT_IN_TIME)


def scd2_history_check(spark: SparkSession, root: str) -> DataFrame:
    return D.open_version_conflicts(D.parse_dimension(_dim(spark, root)))


def scd2_change_set_check(spark: SparkSession, root: str) -> DataFrame:
    return D.change_set_issues(_changes(spark, root))


def _is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its _SUCCESS marker)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def scd2_repair_history(spark: SparkSession, root: str) -> DataFrame:
    """The dimension with overlapping versions cut, written to a new location."""
    path = scratch_dir(spark, "repaired-history")
    repaired = D.repair_history(D.parse_dimension(_dim(spark, root)))
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def scd2_compact_history(spark: SparkSession, root: str) -> DataFrame:
    """The repaired history without versions that carry no change, written to a new location."""
    path = scratch_dir(spark, "compacted-history")
    compacted = D.compact_history(scd2_repair_history(spark, root))
    compacted.write.parquet(path)
    return spark.read.schema(compacted.schema).parquet(path)
