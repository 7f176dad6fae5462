"""Tick preparation, quality reports and trailing-window features.

The raw table is the union of per-company CSV files, one row per line, with
``file_name`` naming the file. Reports are single aggregations (one pass, no
shuffle of rows); cleaning is a pair of filters and a parse; features are
per-company trailing windows computed on bounded blocks (see
``blocked_windows``) so a company holding a large share of the rows is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import parse_tick_time
from sluice.operators.numbering import number_rows
from sluice.session import scratch_dir
from sluice.sources.csv import file_stem

# Text values that mean "no timestamp" in the raw files (exact, case as written).
MISSING_TIME_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Columns profiled for missing values, in table order.
PROFILED = ("company", "timestamp", "open", "high", "low", "close", "volume")

TICK_COLUMNS = ("seq", "company", "timestamp", "open", "high", "low", "close", "volume")

# Anomaly rule: a rise of more than MIN_RISE_PCT percent over the previous
# close, or volume above VOLUME_FACTOR times the mean of the HISTORY rows before.
MIN_RISE_PCT = 0.5
VOLUME_FACTOR = 1.02
HISTORY = 10

# Rows per block of the trailing-window computation.
BLOCK_ROWS = 1 << 20

FEATURE_COLUMNS = (
    "seq", "company", "timestamp", "close", "volume",
    "prev_close", "rolling_avg_volume", "price_change_percent", "anomaly_flag",
)


def merge_tick_rows(bars: DataFrame) -> DataFrame:
    """Tag each raw row with its company (the file name less one '.csv')."""
    return bars.select(
        "seq",
        file_stem("file_name").alias("company"),
        "timestamp", "open", "high", "low", "close", "volume",
    )


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, NaN for floating columns, or a missing-time token for timestamp text."""
    c = F.col(column)
    kind = dict(df.dtypes)[column]
    if kind in ("double", "float"):
        return c.isNull() | F.isnan(c)
    if column == "timestamp" and kind == "string":
        return c.isNull() | c.isin(*MISSING_TIME_TOKENS)
    return c.isNull()


def quality_counts(merged: DataFrame) -> list[Column]:
    """What the quality reports count: all rows, the missing values of each profiled
    column, complete rows, and complete ones with non-positive close or volume."""
    full = complete(merged)
    return [
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(is_missing(merged, c)).alias(c) for c in PROFILED],
        F.count_if(full).alias("rows_complete"),
        F.count_if(full & ~positive()).alias("rows_removed_nonpositive"),
    ]


def profile_report(counts: DataFrame) -> DataFrame:
    """Profiled columns with something missing, most missing first."""
    long = counts.unpivot(["total_rows"], list(PROFILED), "column_name", "missing_count")
    return (
        long.filter(F.col("missing_count") > 0)
        .select(
            "column_name",
            F.col("missing_count").cast("bigint").alias("missing_count"),
            (F.lit(100.0) * F.col("missing_count") / F.col("total_rows")).alias("missing_percent"),
        )
        .orderBy(F.desc("missing_count"), "column_name")
    )


def missing_profile(merged: DataFrame) -> DataFrame:
    return profile_report(merged.agg(*quality_counts(merged)))


# Sentence of the shape summary (the space before the comma is part of it).
SHAPE_SUMMARY = "The dataset consists of %d columns , out of which %d have missing values."


def summary_report(counts: DataFrame) -> DataFrame:
    """Number of profiled columns, how many hold missing values, and rows."""
    with_missing = sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in PROFILED)
    return counts.select(
        F.lit(len(PROFILED)).cast("int").alias("total_columns"),
        with_missing.cast("int").alias("columns_with_missing"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    ).withColumn(
        "message",
        F.format_string(SHAPE_SUMMARY, "total_columns", "columns_with_missing"),
    )


def missing_summary(merged: DataFrame) -> DataFrame:
    return summary_report(merged.agg(*quality_counts(merged)))


def complete(merged: DataFrame) -> Column:
    return ~F.greatest(*[is_missing(merged, c) for c in PROFILED])


def positive(close: str = "close", volume: str = "volume") -> Column:
    return (F.col(close) > 0) & (F.col(volume) > 0)


def removed_report(counts: DataFrame) -> DataFrame:
    """Rows in, complete rows, complete rows with non-positive close or volume, and
    rows out."""
    return counts.select(
        F.col("total_rows").alias("rows_in"),
        "rows_complete",
        "rows_removed_nonpositive",
        (F.col("rows_complete") - F.col("rows_removed_nonpositive")).alias("rows_out"),
    )


def removed_rows(merged: DataFrame) -> DataFrame:
    return removed_report(merged.agg(*quality_counts(merged)))


def clean_ticks(merged: DataFrame) -> DataFrame:
    """Drop rows with a missing value, then rows with non-positive close or
    volume, then parse the time (unparseable times stay, as null)."""
    kept = merged.filter(complete(merged)).filter(positive())
    return kept.withColumn("timestamp", parse_tick_time("timestamp")).select(*TICK_COLUMNS)


def time_order(ts: str = "timestamp", tie: str = "seq") -> list[Column]:
    return [F.col(ts).asc_nulls_last(), F.col(tie).asc()]


def blocked_windows(
    numbered: DataFrame, key: str = "company", history: int = HISTORY, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Trailing features over rows numbered by (key, time order).

    Numbers are cut into blocks of ``block_rows``; the last ``history`` rows
    of each block are copied into the next block, and the windows run per
    (block, key), so a window partition holds at most ``block_rows +
    history`` rows.
    """
    if block_rows < history:
        raise ValueError("block_rows must be at least history")
    r0 = F.col("row_no") - 1
    home = F.expr(f"(row_no - 1) div {int(block_rows)}")
    in_tail = F.pmod(r0, F.lit(block_rows)) >= block_rows - history
    spread = numbered.withColumn("_home", home).withColumn(
        "_blk", F.explode(F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home)))
    )
    w = Window.partitionBy("_blk", key).orderBy("row_no")
    featured = spread.withColumns(
        {
            "prev_close": F.lag("close").over(w),
            "rolling_avg_volume": F.avg("volume").over(w.rowsBetween(-history, -1)),
        }
    )
    return featured.filter(F.col("_blk") == F.col("_home")).drop("row_no", "_blk", "_home")


def number_for_features(prepared: DataFrame, key: str = "company") -> DataFrame:
    """Prepared ticks with a time, numbered in (key, timestamp, seq) order."""
    rows = prepared.filter(F.col("timestamp").isNotNull()).select(
        "seq", "company", "timestamp", "close", "volume"
    )
    return number_rows(rows, [key, "timestamp", "seq"], "row_no")


def price_change_percent(close: str = "close", prev: str = "prev_close") -> Column:
    """(close - prev) / prev * 100; null when prev is null or zero."""
    return F.try_divide(F.col(close) - F.col(prev), F.col(prev)) * F.lit(100)


def price_flag(min_rise_pct: float = MIN_RISE_PCT) -> Column:
    return F.col("price_change_percent") > F.lit(min_rise_pct)


def volume_flag(factor: float = VOLUME_FACTOR) -> Column:
    return F.col("volume") > F.lit(factor) * F.col("rolling_avg_volume")


def tick_features(
    prepared: DataFrame,
    min_rise_pct: float = MIN_RISE_PCT,
    factor: float = VOLUME_FACTOR,
    history: int = HISTORY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per-company previous close, trailing mean volume, percent change and
    the three-valued anomaly flag, for prepared ticks that have a time."""
    featured = blocked_windows(number_for_features(prepared), history=history, block_rows=block_rows)
    return featured.withColumn("price_change_percent", price_change_percent()).withColumn(
        "anomaly_flag", price_flag(min_rise_pct) | volume_flag(factor)
    ).select(*FEATURE_COLUMNS)


def anomalies(features: DataFrame) -> DataFrame:
    return features.filter(F.col("anomaly_flag"))


def anomaly_summary(
    features: DataFrame, min_rise_pct: float = MIN_RISE_PCT, factor: float = VOLUME_FACTOR
) -> DataFrame:
    """Per company: rows, rows flagged by price, by volume, and by either."""
    return features.groupBy("company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(price_flag(min_rise_pct)).alias("price_flags"),
        F.count_if(volume_flag(factor)).alias("volume_flags"),
        F.count_if(F.col("anomaly_flag")).alias("flagged"),
    )


def date_gaps(prepared: DataFrame, key: str = "company", ts: str = "timestamp") -> DataFrame:
    """Runs of calendar days missing between a key's consecutive dates.

    Distinct (key, date) pairs are at most one per calendar day per key, so
    the per-key window is bounded by the length of the calendar, not by the
    number of ticks.
    """
    days = (
        prepared.filter(F.col(ts).isNotNull())
        .select(key, F.to_date(ts).alias("day"))
        .distinct()
    )
    prev = F.lag("day").over(Window.partitionBy(key).orderBy("day"))
    return (
        days.withColumn("prev_day", prev)
        .filter(F.datediff("day", "prev_day") > 1)
        .select(
            key,
            F.date_add("prev_day", 1).alias("gap_start"),
            F.date_sub("day", 1).alias("gap_end"),
            (F.datediff("day", "prev_day") - 1).cast("int").alias("missing_days"),
        )
    )


def daily_bars(prepared: DataFrame) -> DataFrame:
    """One price and volume bar per company and day, from ticks with a time. The first
    and last tick of a day go by time, then ``seq``."""
    place = F.struct("timestamp", "seq")
    return (
        prepared.where("timestamp is not null")
        .groupBy("company", F.to_date("timestamp").alias("trade_date"))
        .agg(
            F.min_by("open", place).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", place).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("ticks"),
        )
    )


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, so that it is not computed again and joins know
    its size."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _passed_by(values: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company, the ``price`` and the ``volume`` that are followed, in the order of
    ``values``, by as many as ``companies`` allows; none if there are no more than those.

    The values of all companies are put in one order over many tasks and each one sought
    is read at its place there, so no task holds all values of a company.
    """
    long = values.select("company", F.explode(F.create_map(F.lit("price"), "price", F.lit("volume"), "volume")).alias("measure", "value"))
    placed = number_rows(long.where("value is not null"), ["measure", "company", "value"], "place")
    spans = placed.groupBy("measure", "company").agg(F.max("place").alias("last"), F.count("*").alias("n"))
    allowed = F.col("allowed")[F.col("measure")]
    sought = spans.join(companies, "company").where(F.col("n") > allowed).select((F.col("last") - allowed).alias("place"))

    def found(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("value"))).alias(measure)

    return placed.join(sought, "place", "left_semi").groupBy("company").agg(found("price"), found("volume"))


def anomaly_thresholds(features: DataFrame, one_in: int = 100) -> DataFrame:
    """Per company, the lowest price change and volume ratio that at most one tick in
    ``one_in`` exceeds, and the ticks that exceed either.

    ``features`` is read twice, so pass stored rows, those of a company together. Only the
    highest values are sorted. Where k values may exceed a threshold, the peaks of k + 1
    groups of rows are k + 1 different values, so the threshold is no lower than the
    lowest of the k + 1 highest peaks: it is that peak or a value above it.
    """

    def usable(value: Column) -> Column:
        return F.when(~F.isnan(value), value)

    rows = features.select(
        "company",
        usable(F.col("price_change_percent")).alias("price"),
        usable(F.col("volume") / F.col("rolling_avg_volume")).alias("volume"),
    )
    # five times as many groups as values that may exceed a threshold
    group = F.expr(f"monotonically_increasing_id() div {max(1, one_in // 5)}")
    peaks = rows.withColumn("group", group).groupBy("company", "group").agg(
        F.count("*").alias("ticks"),
        F.count("price").alias("prices"),
        F.count("volume").alias("volumes"),
        F.max("price").alias("price"),
        F.max("volume").alias("volume"),
    )
    peaks = _stored(peaks, "tick-peaks")
    allowed = [F.floor(F.sum(n) / one_in) for n in ("prices", "volumes")]
    companies = peaks.groupBy("company").agg(
        F.sum("ticks").alias("ticks"), F.create_map(F.lit("price"), allowed[0], F.lit("volume"), allowed[1]).alias("allowed")
    )
    floors = _passed_by(peaks, companies).toDF("company", "price_floor", "volume_floor")
    companies = _stored(companies.join(floors, "company", "left"), "tick-floors")
    high = rows.join(companies, "company").select(
        "company",
        F.when(F.col("price") > F.col("price_floor"), F.col("price")).alias("price"),
        F.when(F.col("volume") > F.col("volume_floor"), F.col("volume")).alias("volume"),
    )
    high = _stored(high.where("price is not null or volume is not null"), "tick-highs")
    thresholds = companies.join(_passed_by(high, companies), "company", "left").select(
        "company",
        "ticks",
        F.coalesce("price", "price_floor").alias("price_threshold"),
        F.coalesce("volume", "volume_floor").alias("volume_factor"),
    )
    thresholds = _stored(thresholds, "tick-thresholds")
    alert = (F.col("price") > F.col("price_threshold")) | (F.col("volume") > F.col("volume_factor"))
    alerts = high.join(thresholds, "company").groupBy("company").agg(F.count_if(alert).alias("alerts"))
    return thresholds.join(alerts, "company", "left").fillna(0, "alerts")
