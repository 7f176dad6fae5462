"""Click activity by time of day, by day and by visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import parse_click_time, time_of_day_slot


def click_histogram(clicks: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows per six-hour slot of the day, all dates pooled; unreadable times
    get the 'Invalid timestamp' slot. Ordered by slot label.

    Only five groups exist, so the partial (map-side) aggregate leaves at
    most five rows per task to shuffle.
    """
    return (
        clicks.select(time_of_day_slot(parse_click_time(ts)).alias("time_interval"))
        .groupBy("time_interval")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("time_interval")
    )


def daily_users(clicks: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Clicks, distinct users and first-time users per day; unreadable times are left
    out. A user is new on the first day with a readable click of theirs."""
    day = F.to_date(parse_click_time(ts)).alias("click_date")
    visits = clicks.select("id", day).where("click_date is not null").groupBy("click_date", "id").count()
    first = visits.groupBy("id").agg(F.min("click_date").alias("click_date"))
    arrivals = first.groupBy("click_date").agg(F.count("*").alias("new_users"))
    days = visits.groupBy("click_date").agg(F.sum("count").alias("clicks"), F.count("id").alias("users"))
    return days.join(arrivals, "click_date", "left").select(
        "click_date", "clicks", "users", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")
    )


def sessions(clicks: DataFrame, ts: str = "timestamp", gap: int = 1800) -> DataFrame:
    """Each user's visits: clicks less than ``gap`` seconds apart belong together.
    Unreadable times are left out.

    Clicks in the same stretch of ``gap`` seconds always share a visit, so they are
    counted before the shuffle. A user then has one row for each such stretch, however
    many clicks it holds.
    """
    timed = clicks.select("id", parse_click_time(ts).alias("at")).where("at is not null")
    micros = F.unix_micros("at")
    stretches = timed.groupBy("id", F.floor(micros / F.lit(gap * 1_000_000)).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n")
    )
    in_order = Window.partitionBy("id").orderBy("stretch")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = stretches.withColumn("begins", F.when(idle < gap * 1_000_000, 0).otherwise(1))
    return (
        begins.withColumn("visit", F.sum("begins").over(in_order))
        .groupBy("id", "visit")
        .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n").alias("clicks"))
        .drop("visit")
    )
