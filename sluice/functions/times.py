"""Parsing wall-clock time text and labelling times of day.

Every parser is strict: text that does not match one of the accepted layouts
exactly, or names an impossible date, gives null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of times in messages and exports.
SECONDS_LAYOUT = "yyyy-MM-dd HH:mm:ss"

# Layouts accepted for click times: date and time with a space or a 'T',
# optionally with a fraction of a second, or a bare date (midnight).
CLICK_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]",
    "yyyy-MM-dd",
)

# Layouts accepted for tick times, tried in this order.
TICK_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm")

# Day-first date layout of the person dimension's CSV export.
DAY_FIRST_DATE = "dd-MM-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str, layout: str = SECONDS_LAYOUT) -> Column:
    """Timestamp from text in exactly one layout; null when it does not fit."""
    return F.try_to_timestamp(_col(text), F.lit(layout))


def parse_time_any(text: Column | str, layouts: Sequence[str]) -> Column:
    """The first layout that fits wins; null when none does."""
    return F.coalesce(*[parse_time(text, layout) for layout in layouts])


def strip_space(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_click_time(text: Column | str) -> Column:
    """Click time: surrounding white space ignored, then CLICK_LAYOUTS. Digits of a
    fraction beyond the ninth, which no layout has, are dropped."""
    return parse_time_any(F.regexp_replace(strip_space(text), r"(:\d{2}\.\d{9})\d+$", "$1"), CLICK_LAYOUTS)


def parse_tick_time(text: Column | str) -> Column:
    """Tick time: TICK_LAYOUTS with no trimming."""
    return parse_time_any(text, TICK_LAYOUTS)


def parse_date(text: Column | str, layout: str = DAY_FIRST_DATE) -> Column:
    return F.try_to_date(_col(text), layout)


def format_date(d: Column | str, layout: str = DAY_FIRST_DATE) -> Column:
    return F.date_format(_col(d), layout)


def time_of_day_slot(ts: Column | str) -> Column:
    """Six-hour slot label of a timestamp; a null time is 'Invalid timestamp'."""
    hour = F.hour(_col(ts))
    return (
        F.when(hour < 6, "00-06")
        .when(hour < 12, "06-12")
        .when(hour < 18, "12-18")
        .when(hour.isNotNull(), "18-24")
        .otherwise("Invalid timestamp")
    )
