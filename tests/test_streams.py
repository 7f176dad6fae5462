import datetime as dt
import json
import re
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators import ticks as T
from sluice.operators.feeds import sliding_counts
from sluice.plans import feeds, streams
from sluice.streaming import sales as S
from sluice.streaming import ticks as K
from sluice.streaming.topics import FileTopic

TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _event_times_in_row_order(path):
    out = []
    for value in pq.read_table(path, columns=["value"]).column("value").to_pylist():
        try:
            obj = json.loads(value)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict):
            continue
        t = obj.get("timestamp")
        if isinstance(t, str) and TIME.fullmatch(t):
            try:
                out.append(dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S"))
            except ValueError:
                continue
    return out


def test_stream_counts_within_bounds(spark, sf01):
    got = {r["window_start"]: r["record_count"] for r in streams.sales_window_counts(spark, sf01).collect()}
    upper = {r["window_start"]: r["record_count"] for r in feeds.sales_window_counts_batch(spark, sf01).collect()}
    times = _event_times_in_row_order(f"{sf01}/sales_feed.parquet")
    lower = {}
    running = None
    for t in times:
        if running is None or running < t + dt.timedelta(seconds=10):
            base = int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 5 * 5
            for s in (base, base - 5):
                start = dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
                lower[start] = lower.get(start, 0) + 1
        running = t if running is None else max(running, t)
    assert set(lower) <= set(got)
    for start, n in got.items():
        assert lower.get(start, 0) <= n <= upper[start]


def _definition(spark, feed):
    recs = K.tick_records(feed).dropDuplicates(["company", "seq"])
    w = Window.partitionBy("company").orderBy("timestamp", "seq")
    feats = recs.withColumns(
        {"prev_close": F.lag("close").over(w), "rolling_avg_volume": F.avg("volume").over(w.rowsBetween(-10, -1))}
    ).withColumn("price_change_percent", T.price_change_percent())
    flagged = feats.withColumn("anomaly_flag", T.price_flag() | T.volume_flag()).filter("anomaly_flag")
    return sorted(tuple(r) for r in flagged.select(*T.FEATURE_COLUMNS).collect())


def test_stream_equals_definition(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/tick_feed.parquet")
    got = sorted(tuple(r) for r in streams.stream_tick_anomalies(spark, sf01).collect())
    assert got == _definition(spark, feed)


def test_tick_stream_restart_neither_loses_nor_repeats(spark, tmp_out):
    # Made-up feed: one company, a repeated message, and a message split over two runs.
    def msg(seqs, closes):
        recs = [
            {"timestamp": f"2024-01-02 10:00:{s:02d}", "company": "A", "close": c, "volume": 100.0, "seq": s}
            for s, c in zip(seqs, closes)
        ]
        return json.dumps(recs)

    rows1 = [("A", msg([1, 2, 3], [100.0, 101.0, 101.0]), dt.datetime(2024, 1, 2, 10, 0, 3))]
    rows2 = [
        ("A", msg([1, 2, 3], [100.0, 101.0, 101.0]), dt.datetime(2024, 1, 2, 10, 0, 4)),
        ("A", msg([4, 5], [103.0, 103.0]), dt.datetime(2024, 1, 2, 10, 0, 5)),
    ]
    topic = FileTopic(spark, f"{tmp_out}/topic", K.TICK_MESSAGE)
    topic.publish(spark.createDataFrame(rows1, K.TICK_MESSAGE))
    out, ck = f"{tmp_out}/out", f"{tmp_out}/ck"
    K.detect_on_stream(topic, out, ck, starting="earliest")
    topic.publish(spark.createDataFrame(rows2, K.TICK_MESSAGE))
    K.detect_on_stream(topic, out, ck, starting="earliest")
    flagged = sorted(r["seq"] for r in K.flagged(spark, out).collect())
    assert flagged == [2, 4]
    late = sorted(r["seq"] for r in spark.read.parquet(f"{out}/late").collect())
    assert late == [1, 2, 3]


def test_state_step_matches_window_on_split_batches(spark, tmp_out):
    rows = []
    for i in range(1, 31):
        vol = None if i % 7 == 0 else float(100 + (i * 37) % 50)
        rows.append({"timestamp": f"2024-01-02 10:{i // 60:02d}:{i % 60:02d}", "company": "Z", "close": 50.0 + (i % 4), "volume": vol, "seq": i})
    msgs = [("Z", json.dumps(rows[i : i + 4]), dt.datetime(2024, 1, 2, 11, 0, i)) for i in range(0, 30, 4)]
    feed = spark.createDataFrame(msgs, K.TICK_MESSAGE)
    topic = FileTopic(spark, f"{tmp_out}/topic", K.TICK_MESSAGE)
    for i in range(0, len(msgs), 3):
        topic.publish(spark.createDataFrame(msgs[i : i + 3], K.TICK_MESSAGE).coalesce(1))
    K.detect_on_stream(topic, f"{tmp_out}/o", f"{tmp_out}/c", starting="earliest", files_per_trigger=1)
    got = sorted(tuple(r) for r in K.flagged(spark, f"{tmp_out}/o").collect())
    assert got == _definition(spark, feed)


def _sale(time):
    # A made-up sales message.
    sale = {"timestamp": f"2024-01-01 {time}", "user_id": 1, "product_id": 1, "quantity": 1, "price": 1.0}
    return (json.dumps(sale), dt.datetime(2024, 1, 1))


LATE_CASE = ["10:01:00", "10:00:10", "10:00:20", "10:03:00", "10:02:00"]


@pytest.mark.parametrize("drained_each_time, dropped", [(False, ["10:00:20"]), (True, ["10:00:10", "10:00:20", "10:02:00"])])
def test_late_events_follow_the_counting_query(spark, tmp_out, drained_each_time, dropped):
    """What is late depends on how the feed is drained; the list follows the counts."""
    topic, metrics = FileTopic(spark, f"{tmp_out}/t", S.SALES_MESSAGE), []

    def drain():
        messages = topic.subscribe(files_per_trigger=1)
        metrics.extend(S.count_windows(spark, messages, f"{tmp_out}/u", f"{tmp_out}/c1"))
        S.store_arrivals(spark, topic.subscribe(files_per_trigger=1), f"{tmp_out}/a", f"{tmp_out}/c2")

    for time in LATE_CASE:
        topic.publish(spark.createDataFrame([_sale(time)], S.SALES_MESSAGE).coalesce(1))
        if drained_each_time:
            drain()
        else:
            sleep(0.05)  # so that the files' times differ
    if not drained_each_time:
        drain()
    late = S.late_events(spark, f"{tmp_out}/a", metrics)
    assert sorted(r["event_time"].strftime("%H:%M:%S") for r in late.collect()) == dropped
    assert sum(m.rows_dropped_by_watermark for m in metrics) == 2 * len(dropped)


def test_late_events_explain_the_missing_counts(spark, sf01, tmp_out):
    metrics = streams._count_feed(spark, sf01, tmp_out, arrivals=True)
    late = S.late_events(spark, f"{tmp_out}/arrivals", metrics)
    missing = {r[0]: r[1] for r in late.select(F.explode("lost_windows").alias("w")).groupBy("w").count().collect()}
    counted = {r["window_start"]: r["record_count"] for r in S.final_counts(spark, f"{tmp_out}/updates").collect()}
    for r in feeds.sales_window_counts_batch(spark, sf01).collect():
        assert counted.get(r["window_start"], 0) + missing.pop(r["window_start"], 0) == r["record_count"]
    assert not missing


def test_metrics_of_many_batches(spark, tmp_out):
    """More micro-batches than Spark keeps reports of by default, and equal file times."""
    topic = FileTopic(spark, f"{tmp_out}/t", S.SALES_MESSAGE)
    rows = [_sale(f"10:{i // 60:02d}:{i % 60:02d}") for i in range(104)] + [("broken", dt.datetime(2024, 1, 1))]
    topic.publish(spark.createDataFrame(spark.sparkContext.parallelize(rows, 105), S.SALES_MESSAGE))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        metrics = S.count_windows(spark, topic.subscribe(files_per_trigger=1), f"{tmp_out}/u", f"{tmp_out}/c")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(metrics) > 100
    assert sum(m.input_rows for m in metrics) == 105 and sum(m.undecodable_messages for m in metrics) == 1


def test_latest_start_is_kept_over_a_restart(spark, tmp_out):
    def tick(seq):
        value = {"timestamp": f"2024-01-02 10:00:{seq:02d}", "company": "A", "close": 10.0**seq, "volume": 1.0, "seq": seq}
        return spark.createDataFrame([("A", json.dumps(value), dt.datetime(2024, 1, 2))], K.TICK_MESSAGE)

    topic, out, checkpoint = FileTopic(spark, f"{tmp_out}/t", K.TICK_MESSAGE), f"{tmp_out}/o", f"{tmp_out}/c"
    topic.publish(tick(1))
    K.detect_on_stream(topic, out, checkpoint)
    topic.publish(tick(2))
    topic.publish(tick(3))
    K.detect_on_stream(topic, out, checkpoint)
    topic.publish(tick(4).withColumn("value", F.lit("ping")))
    topic.publish(tick(5))
    metrics = K.detect_on_stream(topic, out, checkpoint)
    # the first message is skipped, so the second has nothing before it
    assert sorted((r["seq"], r["prev_close"]) for r in K.flagged(spark, out).collect()) == [(3, 100.0), (5, 1000.0)]
    assert sum(m.undecodable_messages for m in metrics) == 1


def test_published_feeds_have_batches_of_ten_in_order(spark, sf001, tmp_out):
    purchases = spark.read.parquet(f"{sf001}/purchase_log.parquet")
    topic = FileTopic(spark, f"{tmp_out}/sales", streams.PUBLISHED_SALES)
    manifest = streams.publish_sales(purchases, topic).orderBy("batch_no").collect()
    sent = topic.spark.read.parquet(topic.path).orderBy("sent", "record_no").collect()
    assert [(r["record_no"], r["batch_no"]) for r in sent] == [(i + 1, i // 10) for i in range(purchases.count())]
    assert manifest[-1]["running_total"] == manifest[-1]["total_records"] == len(sent)
    assert {r["record_count"] for r in manifest[:-1]} == {10}

    ticks = spark.createDataFrame(
        [(i, "Ünïted", dt.datetime(2024, 1, 2, 10, i), 5.0, 2.0) for i in range(25)],
        "seq long, company string, timestamp timestamp, close double, volume double",
    )
    topic = FileTopic(spark, f"{tmp_out}/ticks", streams.PUBLISHED_TICKS)
    manifest = streams.publish_ticks(ticks, topic).orderBy("batch_no").collect()
    assert [(r["record_count"], r["running_total"]) for r in manifest] == [(10, 10), (10, 20), (5, 25)]


@pytest.mark.parametrize("job", ["sales_window_counts", "sales_late_drops", "sales_stream_metrics", "stream_tick_anomalies"])
def test_empty_feeds(spark, tmp_out, job):
    for name, schema in (("sales_feed", S.SALES_MESSAGE), ("tick_feed", K.TICK_MESSAGE)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_out}/{name}.parquet")
    rows = getattr(streams, job)(spark, tmp_out).collect()
    assert job == "sales_stream_metrics" or rows == []


def test_late_records_are_the_repeats(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/tick_feed.parquet")
    recs = K.tick_records(feed)
    repeats = recs.groupBy("company", "seq").count().filter("count > 1")
    expected = repeats.select(F.sum(F.col("count") - 1)).collect()[0][0] or 0
    late = streams.tick_stream_late_records(spark, sf01)
    assert late.count() == expected
    assert late.join(repeats, ["company", "seq"], "left_anti").count() == 0


def test_stream_metrics_account_for_every_message(spark, sf001):
    m = streams.sales_stream_metrics(spark, sf001).collect()
    feed = spark.read.parquet(f"{sf001}/sales_feed.parquet").count()
    assert sum(r["input_rows"] for r in m) == feed
    rejects = feeds.sales_feed_rejects(spark, sf001).count()
    assert sum(r["undecodable_messages"] for r in m) == rejects


def test_sales_stream_restart_neither_loses_nor_double_counts(spark, tmp_out):
    topic = FileTopic(spark, f"{tmp_out}/t", S.SALES_MESSAGE)
    now = dt.datetime(2024, 1, 1)
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    # Made-up sales messages in ascending event time, one every 3 seconds.
    events = [base + dt.timedelta(seconds=3 * i) for i in range(40)]
    rows = [
        (json.dumps({"timestamp": t.strftime("%Y-%m-%d %H:%M:%S"), "user_id": 1, "product_id": 2, "quantity": 1, "price": 2.5}), now)
        for t in events
    ]
    topic.publish(spark.createDataFrame(rows[:20], S.SALES_MESSAGE))
    updates, ck = f"{tmp_out}/u", f"{tmp_out}/ck"
    S.count_windows(spark, topic.subscribe(), updates, ck)
    topic.publish(spark.createDataFrame(rows[20:], S.SALES_MESSAGE))
    S.count_windows(spark, topic.subscribe(), updates, ck)
    final = {r["window_start"]: r["record_count"] for r in S.final_counts(spark, updates).collect()}
    expected = {
        r["window_start"]: r["record_count"]
        for r in sliding_counts(spark.createDataFrame([(t,) for t in events], "event_time timestamp")).collect()
    }
    assert final == expected


def test_live_window_counts_on_a_trigger(spark, tmp_out):
    topic = FileTopic(spark, f"{tmp_out}/t", S.SALES_MESSAGE)
    now = dt.datetime(2024, 1, 1)
    # Made-up sales messages at 1, 5 and 12 seconds past 10:00.
    rows = [
        (json.dumps({"timestamp": f"2024-01-01 10:00:{s:02d}", "user_id": 1, "product_id": 1, "quantity": 1, "price": 1.0}), now)
        for s in (1, 5, 12)
    ]
    topic.publish(spark.createDataFrame(rows, S.SALES_MESSAGE))
    query = S.count_windows(spark, topic.subscribe(), f"{tmp_out}/u", f"{tmp_out}/ck", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["window_start"].second, r["record_count"]) for r in S.final_counts(spark, f"{tmp_out}/u").collect())
    assert got == sorted([(55, 1), (0, 2), (5, 2), (10, 1)])


def test_batches_in_small_blocks_equal_the_batch_job(spark, tmp_out):
    """A made-up company with half of all records, in blocks far smaller than its share;
    the second batch runs twice, as after a lost executor."""
    start = dt.datetime(2024, 1, 2)
    rows = [
        (i, "HOT" if i % 2 else f"c{i % 12}", start + dt.timedelta(seconds=i), 50.0 + (i * 7) % 5, None if i % 9 == 0 else float(i % 31))
        for i in range(1, 301)
    ]
    batches = [rows[:100], rows[90:220], rows[220:]]
    for batch_id in (0, 1, 1, 2):
        K.advance(spark.createDataFrame(batches[batch_id], K.RECORD), tmp_out, batch_id, block_rows=16)
    want = T.anomalies(T.tick_features(spark.createDataFrame(rows, K.RECORD)))
    assert sorted(map(tuple, K.flagged(spark, tmp_out).collect())) == sorted(map(tuple, want.collect()))
    assert sorted(row.seq for row in K.late(spark, tmp_out).collect()) == list(range(91, 101))


def test_a_batch_is_read_once_for_all_its_outputs(spark, tmp_out):
    """Made-up records: repeats with another price at the same time, of which one counts, and
    a batch that holds nothing new."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    start = dt.datetime(2024, 1, 2)
    rows = [(i, "A", start + dt.timedelta(seconds=i), float(price), 1.0) for i in range(1, 41) for price in (i, 2 * i)]
    for batch_id in (0, 1):
        K.advance(spark.createDataFrame(rows, K.RECORD).mapInArrow(counted, K.RECORD), tmp_out, batch_id)
        assert read.value == len(rows) * (batch_id + 1)
    late = spark.read.parquet(f"{tmp_out}/late")
    assert {row.batch_id: row["count"] for row in late.groupBy("batch_id").count().collect()} == {0: 40, 1: 80}
    kept = [spark.read.parquet(f"{tmp_out}/tails/version={i}").orderBy("seq").collect() for i in (0, 1)]
    assert kept[0] == kept[1] and [row.seq for row in kept[0]] == list(range(31, 41))
    first = {(row.seq, row.close) for row in late.where("batch_id = 0").collect()}
    assert first.isdisjoint((row.seq, row.close) for row in kept[0])


def test_merged_updates_have_one_row_per_window(spark, tmp_out):
    """Made-up counts of four windows; the batch that merges runs twice."""
    at = lambda window, seconds=0: dt.datetime(2024, 1, 1, 0, window, seconds)
    latest = {}
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        changed = [(at(w), at(w, 10), 10 * batch_id + w) for w in range(4) if (batch_id + w) % 3]
        S.store_updates(spark.createDataFrame(changed, S.COUNTS), tmp_out, batch_id, every=3)
        latest |= {row[0]: row[2] for row in changed}
        found = S.final_counts(spark, tmp_out).collect()
        assert {row.window_start: row.record_count for row in found} == latest and len(found) == len(latest)
    assert spark.read.parquet(f"{tmp_out}/merged/upto=5").count() == 4
