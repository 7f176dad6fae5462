import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators import ticks as T

SCHEMA = "seq bigint, company string, timestamp timestamp, close double, volume double"


def _ticks(spark, rows):
    base = dt.datetime(2024, 1, 2, 9, 15)
    data = [(s, c, base + dt.timedelta(minutes=m), close, vol) for s, c, m, close, vol in rows]
    return spark.createDataFrame(data, SCHEMA).withColumns(
        {"open": F.col("close"), "high": F.col("close"), "low": F.col("close")}
    )


CASES = [
    # seq, company, minute, close, volume, expected flag
    (1, "A", 0, 100.0, 100.0, None),
    (2, "A", 1, 101.0, 100.0, True),
    (3, "A", 2, 90.0, 100.0, False),
    (4, "A", 3, 90.0, 102.0, False),
    (5, "A", 4, 90.0, 200.0, True),
    (6, "B", 0, 0.0, 10.0, None),
    (7, "B", 1, 0.0, 10.0, None),
    (8, "B", 2, 5.0, 50.0, True),
]


@pytest.mark.parametrize("block_rows", [10, 11, 13, 1 << 20])
def test_flags_follow_the_rule(spark, block_rows):
    df = _ticks(spark, [c[:5] for c in CASES])
    got = {r["seq"]: r["anomaly_flag"] for r in T.tick_features(df, block_rows=block_rows).collect()}
    assert got == {c[0]: c[5] for c in CASES}


@pytest.mark.parametrize("block_rows", [10, 12, 25])
def test_blocks_do_not_change_windows(spark, block_rows):
    # Several companies of uneven size, some longer than a block, tied times.
    rows = []
    seq = 0
    for company, n in (("HOT", 57), ("B", 3), ("C", 14), ("D", 1), ("E", 23)):
        for i in range(n):
            seq += 1
            rows.append((seq, company, i // 2, 100.0 + (i * 7 % 5), 10.0 + (i * 13 % 11)))
    df = _ticks(spark, rows)
    small = {r["seq"]: tuple(r) for r in T.tick_features(df, block_rows=block_rows).collect()}
    whole = {r["seq"]: tuple(r) for r in T.tick_features(df, block_rows=1 << 20).collect()}
    assert small == whole
    assert len(small) == len(rows)


def test_trailing_mean_slides_over_ten_rows(spark):
    rows = [(i, "A", i, 10.0, float(i)) for i in range(1, 16)]
    out = {r["seq"]: r["rolling_avg_volume"] for r in T.tick_features(_ticks(spark, rows), block_rows=10).collect()}
    assert out[1] is None
    assert out[2] == 1.0
    assert out[12] == pytest.approx(sum(range(2, 12)) / 10)
    assert out[15] == pytest.approx(sum(range(5, 15)) / 10)


def test_cleaning_rules(spark):
    nan = float("nan")
    raw = spark.createDataFrame(
        [
            (1, "X.csv", "2024-01-02 09:15:00", 1.0, 1.0, 1.0, 1.0, 1.0),
            (2, "X.csv", "NA", 1.0, 1.0, 1.0, 1.0, 1.0),
            (3, "X.csv", "2024-01-02 09:16:00", 1.0, 1.0, 1.0, nan, 1.0),
            (4, "X.csv", "2024-01-02 09:17:00", 1.0, 1.0, 1.0, 1.0, 0.0),
            (5, "X.csv", "2024-01-02 09:18:00", None, 1.0, 1.0, 1.0, 1.0),
            (6, "ABC.csv.OLD.csv", "2024-02-30 10:00:00", 1.0, 1.0, 1.0, 1.0, 1.0),
            (7, "X.csv", "2024-01-02T09:19:00", 1.0, 1.0, 1.0, 2.0, 1.0),
            (8, "X.csv", "2024-01-02 09:20", 1.0, 1.0, 1.0, -1.0, 1.0),
            (9, "X.csv", " 2024-01-02 09:21:00", 1.0, 1.0, 1.0, 3.0, 1.0),
        ],
        "seq bigint, file_name string, timestamp string, open double, high double, low double, close double, volume double",
    )
    merged = T.merge_tick_rows(raw)
    assert {r["company"] for r in merged.collect()} == {"X", "ABC.csv.OLD"}
    cleaned = {r["seq"]: r["timestamp"] for r in T.clean_ticks(merged).collect()}
    assert cleaned == {
        1: dt.datetime(2024, 1, 2, 9, 15),
        6: None,
        7: dt.datetime(2024, 1, 2, 9, 19),
        9: None,
    }
    removed = T.removed_rows(merged).collect()[0].asDict()
    assert removed == {"rows_in": 9, "rows_complete": 6, "rows_removed_nonpositive": 2, "rows_out": 4}
    profile = [tuple(r) for r in T.missing_profile(merged).collect()]
    assert [p[:2] for p in profile] == [("close", 1), ("open", 1), ("timestamp", 1)]
    summary = T.missing_summary(merged).collect()[0]
    assert summary["message"] == "The dataset consists of 7 columns , out of which 3 have missing values."


def test_date_gaps(spark):
    rows = [(i, "A", d * 24 * 60, 1.0, 1.0) for i, d in enumerate([0, 1, 4, 4, 5, 9])]
    gaps = [tuple(r) for r in T.date_gaps(_ticks(spark, rows)).orderBy("gap_start").collect()]
    assert gaps == [
        ("A", dt.date(2024, 1, 4), dt.date(2024, 1, 5), 2),
        ("A", dt.date(2024, 1, 8), dt.date(2024, 1, 10), 3),
    ]


def test_thresholds_follow_their_definition(spark):
    """Made-up features: a company with half of all rows, one whose price hardly moves, ones
    with few rows, missing values or no name. The rows are read twice, however many they are."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    chance = random.Random(7)
    rows = []
    for company, count in (("hot", 1700), ("still", 950), ("odd", 401), ("few", 3), ("one", 1), ("none", 5), (None, 130)):
        for i in range(count):
            price = chance.choice([0.0, 0.0, -0.5, 1.5]) if company == "still" else round(chance.gauss(0, 1), 2)
            price = None if company == "none" or i % 11 == 5 else math.nan if i % 13 == 6 else price
            rows.append((company, price, float(chance.randrange(1, 400)), None if company == "none" or i % 17 == 0 else 8.0))
    schema = "company string, price_change_percent double, volume double, rolling_avg_volume double"
    features = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)

    def threshold(values):
        values = sorted(v for v in values if v is not None and not math.isnan(v))
        return values[-1 - len(values) // 100] if values else None

    want = set()
    for company in {row[0] for row in rows}:
        own = [(price, volume / mean if mean else None) for name, price, volume, mean in rows if name == company]
        limits = [threshold(values) if company else None for values in zip(*own)]
        alerts = sum(any(v is not None and top is not None and v > top for v, top in zip(row, limits)) for row in own)
        want.add((company, len(own), *limits, alerts))
    assert {tuple(row) for row in T.anomaly_thresholds(features).collect()} == want
    assert read.value == 2 * len(rows)
