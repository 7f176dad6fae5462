"""Daily summaries, watermark losses, repaired histories and new labels against
plain Python over the rows they start from."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators import feeds as M
from sluice.operators.dimensions import DIM_COLUMNS, compact_history, parse_dimension, repair_history
from sluice.plans import clicks, dimensions, feeds, learning


def test_daily_users(spark, sf01):
    rows = [r.asDict() for r in clicks.click_daily_users(spark, sf01).collect()]
    from sluice.functions.times import parse_click_time

    log = spark.read.parquet(f"{sf01}/click_log.parquet").select("id", F.to_date(parse_click_time("timestamp")).alias("d"))
    days, first = defaultdict(list), {}
    for r in log.where("d is not null").collect():
        days[r.d].append(r.id)
        first[r.id] = min(r.d, first.get(r.id, r.d))
    want = {d: (len(i), len(set(i)), sum(first[x] == d for x in set(i))) for d, i in days.items()}
    assert {r["click_date"]: (r["clicks"], r["users"], r["new_users"]) for r in rows} == want


def test_daily_revenue_counts_redelivered_messages_once(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/sales_feed.parquet")
    sales = defaultdict(list)
    for r in M.decode_sales(feed.distinct()).dropna(subset=["event_time", "product_id", "quantity", "price"]).collect():
        sales[r.event_time.date(), r.product_id].append(r)
    found = {(r.sale_date, r.product_id): r for r in feeds.sales_daily_revenue(spark, sf01).collect()}
    assert found.keys() == sales.keys()
    for key, own in sales.items():
        assert (found[key].sales, found[key].units) == (len(own), sum(r.quantity for r in own))
        assert found[key].revenue == pytest.approx(sum(r.quantity * r.price for r in own))
    again = M.daily_revenue(feed.union(feed))
    assert again.agg(F.sum("sales")).first()[0] == sum(r.sales for r in found.values())


def test_watermark_loss(spark, sf01):
    events = sorted(
        (r.created_at, r.event_time) for r in feeds.decode_sales_feed(spark, sf01).where("event_time is not null").collect()
    )
    want = {delay: [0, 0] for delay in feeds.DELAYS}
    front = highest = None
    for i, (made, time) in enumerate(events):
        if i and events[i - 1][0] < made:
            front = highest
        highest = max(time, highest or time)
        if front:
            last = int(time.replace(tzinfo=dt.timezone.utc).timestamp()) // 5 * 5 + 10
            for delay, lost in want.items():
                gone = [front.replace(tzinfo=dt.timezone.utc).timestamp() >= end + delay for end in (last, last - 5)]
                lost[0] += all(gone)
                lost[1] += sum(gone)
    rows = feeds.sales_watermark_loss(spark, sf01).collect()
    assert {r.delay_seconds: [r.late_events, r.lost_counts] for r in rows} == want
    assert all(r.events == len(events) and r.lost_percent == pytest.approx(50 * r.lost_counts / len(events)) for r in rows)
    none = M.watermark_loss(feeds.decode_sales_feed(spark, sf01).limit(0), [10]).collect()
    assert [tuple(r) for r in none] == [(10, 0, 0, 0, None)]


def test_repaired_history(spark, sf01):
    source = parse_dimension(spark.read.parquet(f"{sf01}/person_dim.parquet"))
    names = defaultdict(list)
    for r in source.collect():
        if r.name is not None and r.start_date is not None:
            names[r.name].append(r)
    ends = {r.idx: r.end_date for r in source.collect()}
    for own in names.values():
        own.sort(key=lambda r: (r.start_date, r.idx))
        for r, following in zip(own, own[1:]):
            if r.end_date is None or r.end_date > following.start_date:
                ends[r.idx] = following.start_date
    before = {r.idx: r.end_date for r in source.collect()}
    found = dimensions.scd2_repair_history(spark, sf01)
    rows = found.collect()
    assert {r.idx: r.end_date for r in rows} == ends and len(rows) == len(ends)
    assert all(r.repaired == (before[r.idx] != r.end_date) for r in rows)


def test_overlapping_versions_are_cut(spark):
    day = dt.date
    rows = [
        (1, "a", None, day(2024, 1, 1), None),
        (2, "a", None, day(2024, 2, 1), day(2024, 9, 1)),
        (3, "a", None, day(2024, 2, 1), day(2024, 3, 1)),
        (4, "a", None, day(2024, 5, 1), None),
        (5, "A", None, day(2024, 1, 1), None),
        (6, None, None, day(2024, 1, 1), None),
        (7, "a", None, None, day(2024, 9, 1)),
    ]
    table = spark.createDataFrame(rows, "idx long, name string, dob date, start_date date, end_date date")
    repaired = repair_history(table)
    changed = {r.idx: r.end_date for r in repaired.where("repaired").collect()}
    assert changed == {1: day(2024, 2, 1), 2: day(2024, 2, 1)}
    assert repaired.count() == 7
    assert repair_history(repaired.select(*DIM_COLUMNS)).where("repaired").count() == 0


def compacted(rows):
    """The rows joined one after another."""
    done = []
    for r in sorted((r for r in rows if r[1] is not None and r[3] is not None), key=lambda r: (r[1], r[3], r[0])):
        last = done[-1] if done else None
        if last and (last[1], last[2], last[4]) == (r[1], r[2], r[3]) and r[4] is not None and r[4] >= r[3]:
            last[4:] = r[4], last[5] + 1
        else:
            done.append([*r, 1])
    return {*map(tuple, done), *((*r, 1) for r in rows if r[1] is None or r[3] is None)}


def test_compacted_history(spark, sf01):
    before = [tuple(r) for r in dimensions.scd2_repair_history(spark, sf01).select(*DIM_COLUMNS).collect()]
    assert {tuple(r) for r in dimensions.scd2_compact_history(spark, sf01).collect()} == compacted(before)


def test_versions_without_change_are_joined(spark):
    """Invented versions: chains, a gap, another dob, open and backward ends, missing names."""
    day = [dt.date(2024, 1, d + 1) for d in range(20)]
    rows = [
        (1, "a", None, day[0], day[2]), (2, "a", None, day[2], day[4]), (3, "a", None, day[4], day[4]), (4, "a", None, day[4], None),
        (5, "b", day[0], day[0], day[2]), (6, "b", day[1], day[2], day[4]), (7, "b", day[1], day[4], day[6]), (8, "b", day[1], day[7], day[9]),
        (9, "b", day[1], day[9], day[8]), (10, None, None, day[0], day[2]), (11, None, None, day[2], day[4]), (12, "c", None, None, day[4]),
        (13, "B", day[1], day[6], day[7]),
    ]
    table = spark.createDataFrame(rows, "idx long, name string, dob date, start_date date, end_date date")
    done = compact_history(table)
    assert {tuple(r) for r in done.collect()} == compacted(rows)
    assert {r.idx: r.versions for r in done.collect() if r.versions > 1} == {1: 3, 6: 2}
    assert compact_history(done).where("versions > 1").count() == 0
    assert compact_history(table.limit(0)).count() == 0


def test_labels_of_new_images(spark, sf001):
    labels = {r.image_id: r.target for r in spark.read.parquet(f"{sf001}/digit_labels.parquet").collect()}
    images = {r.image_id for r in spark.read.parquet(f"{sf001}/digit_pixels.parquet").select("image_id").collect()}
    rows = learning.label_new_images(spark, sf001).collect()
    assert sorted(r.image_id for r in rows) == sorted(i for i in images if labels.get(i) is None)
    assert {r.prediction for r in rows} <= {*labels.values(), None}
