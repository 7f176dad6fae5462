"""Click activity by time of day, by day and by visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.clicks import click_histogram as histogram
from sluice.operators.clicks import daily_users, sessions
from sluice.session import use_utc
from sluice.sources.csv import read_csv, write_tsv_report
from sluice.sources.tables import read_table


def click_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per slot over the whole click log, ordered by slot label."""
    use_utc(spark)
    return histogram(read_table(spark, root, "click_log"))


def click_daily_users(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, users and first-time users per day over the whole click log."""
    use_utc(spark)
    return daily_users(read_table(spark, root, "click_log"))


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits, separated by half an hour without a click."""
    use_utc(spark)
    return sessions(read_table(spark, root, "click_log"))


def click_histogram_job(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read the click CSV (header, all text), write the histogram as one
    tab-separated file with a header row in slot order, and return it."""
    use_utc(spark)
    result = histogram(read_csv(spark, csv_path))
    write_tsv_report(result, out_path, ["time_interval"])
    return result
