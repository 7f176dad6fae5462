"""Replays of stored, numbered feeds."""

import os

import pytest

from sluice.sources.numbered import store_feed, stream_feed
from sluice.streaming.topics import run_through

SCHEMA = "place long, value string, at timestamp"


def feed(spark, path, count):
    records = spark.range(1, count + 1).selectExpr("id place", "if(id % 9 = 0, null, string(id)) value", "timestamp_seconds(id) at")
    store_feed(records.repartition(5), "place", path)
    return records


def test_one_query_replays_in_order(spark, tmp_out):
    records = feed(spark, f"{tmp_out}/f", 95)
    for folder, _, names in os.walk(f"{tmp_out}/f/rows"):
        for name in names:
            os.utime(os.path.join(folder, name), (1, 1))
    seen = {}
    stream = stream_feed(spark, f"{tmp_out}/f", SCHEMA, "place", 20)
    run_through(stream.writeStream.foreachBatch(lambda df, i: seen.update({i: df.collect()})), f"{tmp_out}/c", spark)
    assert [sorted(row.place for row in seen[i]) for i in sorted(seen)] == [list(range(i, min(i + 20, 96))) for i in range(1, 96, 20)]
    assert sorted(row for rows in seen.values() for row in rows) == sorted(records.collect())


def test_each_file_holds_one_stretch(spark, tmp_out):
    """However the records lie before, so that a micro-batch needs few files."""
    records = spark.range(1, 96).selectExpr("id place").repartition(5)
    store_feed(records, "place", f"{tmp_out}/f", per_file=10)
    files = spark.read.parquet(f"{tmp_out}/f/index").orderBy("low").collect()
    assert [(f.low, f.high) for f in files] == [(i, min(i + 9, 95)) for i in range(1, 96, 10)]


def test_a_restart_goes_on_after_the_last_batch(spark, tmp_out):
    feed(spark, f"{tmp_out}/f", 60)
    done = []

    def save(df, i):
        if len(done) == 2 and not failed:
            failed.append(i)
            raise RuntimeError("stopped on purpose")
        done.append(sorted(row.place for row in df.collect()))

    failed = []
    stream = stream_feed(spark, f"{tmp_out}/f", SCHEMA, "place", 20)
    with pytest.raises(Exception, match="stopped on purpose"):
        run_through(stream.writeStream.foreachBatch(save), f"{tmp_out}/c", spark)
    assert failed
    for _ in range(2):
        again = stream_feed(spark, f"{tmp_out}/f", SCHEMA, "place", 20)
        run_through(again.writeStream.foreachBatch(save), f"{tmp_out}/c", spark)
    assert done == [list(range(i, i + 20)) for i in (1, 21, 41)]


def test_an_empty_feed_ends_at_once(spark, tmp_out):
    feed(spark, f"{tmp_out}/f", 0)
    seen = []
    stream = stream_feed(spark, f"{tmp_out}/f", SCHEMA, "place", 20)
    run_through(stream.writeStream.foreachBatch(lambda df, i: seen.append(df.count())), f"{tmp_out}/c", spark)
    assert sum(seen) == 0
