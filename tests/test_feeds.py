import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sluice.operators import feeds as M
from sluice.plans import feeds as plans
from sluice.plans import streams


def test_sales_round_trip(spark, sf01):
    feed = streams.publish_sales_feed(spark, sf01)
    log = spark.read.parquet(f"{sf01}/purchase_log.parquet")
    assert feed.count() == log.count()
    back = feed.select("line_no", F.from_json("value", M.SALES_FIELDS).alias("j")).select("line_no", "j.*")
    assert sorted(map(tuple, back.collect())) == sorted(
        map(tuple, log.select("line_no", "timestamp", "user_id", "product_id", "quantity", "price").collect())
    )
    numbers = [r["record_no"] for r in feed.select("record_no").collect()]
    assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_sales_order_puts_bad_times_last(spark):
    rows = [(1, "2024-01-01 00:00:10"), (2, None), (3, "2024-01-01 00:00:05"), (4, "junk"), (5, "2024-01-01 00:00:05")]
    df = spark.createDataFrame(rows, "line_no bigint, timestamp string").withColumns(
        {"user_id": F.lit(1), "product_id": F.lit(2), "quantity": F.lit(3), "price": F.lit(1.5)}
    )
    got = [r["line_no"] for r in M.sales_messages(df).orderBy("record_no").collect()]
    assert got == [3, 5, 1, 2, 4]


def test_tick_feed_round_trip(spark, sf001):
    feed = streams.publish_tick_feed(spark, sf001)
    packed = feed.select("batch_no", F.col("value"), F.lit(dt.datetime(2024, 1, 1)).alias("created_at"))
    decoded = M.decode_ticks(packed)
    prepared = plans._prepared(spark, sf001)
    assert sorted(map(tuple, decoded.select("seq", "company", "timestamp", "close", "volume").collect())) == sorted(
        map(tuple, prepared.select("seq", "company", "timestamp", "close", "volume").collect())
    )
    sizes = sorted((r["batch_no"], r["n"]) for r in feed.select("batch_no", F.json_array_length("value").alias("n")).collect())
    assert all(n == 10 for _, n in sizes[:-1]) and 1 <= sizes[-1][1] <= 10


def test_manifest_laws(spark, sf01):
    m = plans.sales_batch_manifest(spark, sf01).orderBy("batch_no").collect()
    total = m[0]["total_records"]
    assert sum(r["record_count"] for r in m) == total
    assert all(r["first_record"] == prev["last_record"] + 1 for prev, r in zip(m, m[1:]))


def test_decode_and_reject(spark):
    # Made-up messages covering each kind of damage.
    values = [
        '{"timestamp": "2024-01-01 10:00:00", "user_id": 1, "product_id": 7, "quantity": 3.0, "price": "9.5"}',
        '{"timestamp": "2024-01-01T10:00:00", "user_id": null, "product_id": 7, "quantity": 2, "price": 9}',
        '{"timestamp": "2024-01-01 10:00:0',
        "ping",
        "[]",
        "",
        '{"timestamp": null, "user_id": 5, "product_id": 1, "quantity": 1, "price": 1.0}\n',
        '{"user_id": 6} trailing',
    ]
    feed = spark.createDataFrame([(v, dt.datetime(2024, 1, 1)) for v in values], "value string, created_at timestamp")
    decoded = [tuple(r)[:5] for r in M.decode_sales(feed).collect()]
    assert decoded == [
        (dt.datetime(2024, 1, 1, 10), 1, 7, None, None),
        (None, None, 7, 2, 9.0),
        (None, 5, 1, 1, 1.0),
    ]
    assert M.sales_rejects(feed).count() == 5


def test_tick_decode_shapes(spark):
    # Made-up tick messages: packed, bare, noise, missing seq, wrong key.
    values = [
        '[{"timestamp": "2024-01-01 10:00:00", "company": "A", "close": 1.5, "volume": 10, "seq": 1},'
        ' {"timestamp": "bad", "company": "A", "close": null, "volume": 11, "seq": 2}]',
        '{"timestamp": "2024-01-01 10:00:05", "company_name": "B", "close": 2, "volume": 1, "seq": 3}',
        '[{"timestamp": "2024-01-01 10:00:06", "company": "C"}]',
        '[{"timestamp": "2024-01-01 10:00:07", "company": 42, "close": "NaN", "volume": true, "seq": 5},'
        ' {"company": "D", "seq": 6.0}]',
        "{}",
        "[]",
        "ping",
        '[{"seq": 4',
    ]
    feed = spark.createDataFrame([(v, dt.datetime(2024, 1, 1)) for v in values], "value string, created_at timestamp")
    got = sorted(tuple(r)[:5] for r in M.decode_ticks(feed).collect())
    assert got == [
        (1, "A", dt.datetime(2024, 1, 1, 10), 1.5, 10.0),
        (2, "A", None, None, 11.0),
        (3, None, dt.datetime(2024, 1, 1, 10, 0, 5), 2.0, 1.0),
        (5, None, dt.datetime(2024, 1, 1, 10, 0, 7), None, None),
    ]
    assert M.tick_rejects(feed).count() == 5


def test_every_message_decoded_or_rejected(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/tick_feed.parquet")
    yielding = M.decode_ticks(feed.withColumn("created_at", F.col("created_at"))).count() > 0
    assert yielding
    rejected = plans.tick_feed_rejects(spark, sf01).count()
    with_records = feed.filter(F.coalesce(F.size(M._tick_records(F.col("value"))), F.lit(0)) > 0).count()
    assert rejected + with_records == feed.count()
    sales = spark.read.parquet(f"{sf01}/sales_feed.parquet")
    assert plans.sales_feed_rejects(spark, sf01).count() + plans.decode_sales_feed(spark, sf01).count() == sales.count()


def test_sliding_windows(spark):
    base = dt.datetime(2024, 1, 1, 10, 0)
    ev = spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in (1, 5, 12)], "event_time timestamp")
    got = sorted((r["window_start"].second if r["window_start"].minute == 0 else r["window_start"].second - 60, r["record_count"]) for r in M.sliding_counts(ev).collect())
    assert got == [(-5, 1), (0, 2), (5, 2), (10, 1)]


def test_quarantine_writes_and_counts(spark, sf001, tmp_out):
    n = plans.quarantine(plans.tick_feed_rejects(spark, sf001), f"{tmp_out}/q")
    assert n == spark.read.parquet(f"{tmp_out}/q").count() == plans.tick_feed_rejects(spark, sf001).count()


def test_manifest_matches_published_numbering(spark, sf01):
    from sluice.operators.feeds import batch_manifest

    feed = streams.publish_sales_feed(spark, sf01)
    audited = sorted(map(tuple, batch_manifest(feed).collect()))
    assert audited == sorted(map(tuple, plans.sales_batch_manifest(spark, sf01).collect()))
    empty = spark.createDataFrame([], "seq bigint")
    assert M.manifest_for(empty).count() == 0


def test_packed_ticks_keep_non_ascii_and_nulls(spark):
    # Made-up ticks: non-ASCII and emoji company names, a missing time, odd counts per batch.
    names = ["Ünïcødé & Co", "東京 Trading", "A+B %20 C", "🚀 Rocket"]
    rows = []
    for i in range(23):
        ts = None if i == 7 else dt.datetime(2024, 1, 2, 9, 15) + dt.timedelta(minutes=i)
        rows.append((i + 1, names[i % 4], ts, 100.0 + i / 4, float(i * 3)))
    prepared = spark.createDataFrame(rows, "seq bigint, company string, timestamp timestamp, close double, volume double")
    packed = M.tick_batches(prepared).withColumn("created_at", F.current_timestamp())
    assert sorted(r["batch_no"] for r in packed.select("batch_no").collect()) == [0, 1, 2]
    back = sorted(tuple(r)[:5] for r in M.decode_ticks(packed).collect())
    assert back == sorted(rows)
    last = packed.filter("batch_no = 2").select(F.json_array_length("value")).collect()[0][0]
    assert last == 3


def test_packed_ticks_stage_only_what_is_sent(spark):
    """Prices that no message holds are neither sorted nor written, and the time is once."""
    # Made-up ticks: one repeats another, one has no time, one no company and figures.
    early = dt.datetime(2024, 1, 2, 9, 15)
    rows = [(3, "A", early, 1.0, 2.0), (1, "B", None, 3.0, 4.0), (2, "A", early, 5.0, 6.0), (2, "A", early, 5.0, 6.0), (4, None, early, None, None)]
    sent = spark.createDataFrame(rows, "seq bigint, company string, timestamp timestamp, close double, volume double")
    packed = M.tick_batches(sent.withColumns({"open": F.lit(1.0), "high": F.lit(1.0), "low": F.lit(1.0)}))
    value = packed.collect()[0]["value"]
    assert [record["seq"] for record in json.loads(value)] == [2, 2, 3, 4, 1]
    assert value.endswith('{"timestamp":null,"company":"B","close":3.0,"volume":4.0,"seq":1}]')
    staged = spark.read.parquet(*packed.inputFiles()).columns
    assert sorted(staged) == ["_num_id", "close", "company", "seq", "timestamp", "volume"]


# Made-up messages: whole ones, and ones with something wrong or left over.
@pytest.mark.parametrize(
    "value, decoded",
    [
        ('{"user_id":1,"price":2.5} ', (1, 2.5)),
        ('{"user_id":2,"price":"NaN"}', (2, None)),
        ('{"user_id":2,"price":"Infinity"}', (2, None)),
        ('{"user_id":1} {"user_id":2}', None),
        ('{"user_id":1} x}', None),
        ('{"user_id":1},{"user_id":2}', None),
        ('{"user_id":1}] [{"user_id":2}', None),
        ("{'user_id':3}", None),
        ("", None),
    ],
)
def test_sales_messages_are_one_whole_object(spark, value, decoded):
    feed = spark.createDataFrame([(value,)], "value string").withColumn("created_at", F.current_timestamp())
    rows = [(r["user_id"], r["price"]) for r in M.decode_sales(feed).collect()]
    assert rows == ([decoded] if decoded else [])
    assert M.sales_rejects(feed).count() == (not decoded)


@pytest.mark.parametrize(
    "value, seqs",
    [
        ('[{"seq":1},{"seq":2}]', [1, 2]),
        ('{"seq":3}', [3]),
        ('[{"seq":1}] [{"seq":2}]', []),
        ('{"seq":1} x}', []),
        ('[{"seq":1}', []),
    ],
)
def test_tick_messages_are_one_whole_value(spark, value, seqs):
    feed = spark.createDataFrame([(value,)], "value string").withColumn("created_at", F.current_timestamp())
    assert [r["seq"] for r in M.decode_ticks(feed).collect()] == seqs
    assert M.tick_rejects(feed).count() == (not seqs)
