import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.lines import WIDE_LINE_END, count_lines, split_lines
from sluice.operators import texts as X
from sluice.plans.texts import notified_line_counts_job
from sluice.sources.texts import read_text_objects
from sluice.streaming.files import read_reports, write_arrival_reports, write_notified_counts
from sluice.streaming.topics import FileTopic

CASES = [
    ("", 0, 0),
    ("a", 1, 1),
    ("a\n", 1, 1),
    ("\n\n", 2, 2),
    ("a\r\n\r\nb", 3, 3),
    ("a\rb", 2, 2),
    ("a\fb\x85c", 1, 3),
    ("x y ", 1, 2),
    ("\x1c\x1d\x1e", 1, 3),
]


@pytest.mark.parametrize("text,plain,wide", CASES)
def test_line_counts(spark, text, plain, wide):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(count_lines("t").alias("a"), count_lines("t", WIDE_LINE_END).alias("b")).collect()[0]
    assert (row["a"], row["b"]) == (plain, wide)
    assert row["a"] == len(text.encode().decode().splitlines(keepends=False)) or "\f" in text or "\x85" in text or " " in text or "\x1c" in text


@pytest.mark.parametrize("text", [c[0] for c in CASES] + ["ab\r\ncd\ref\n", "\r\r\n\n", "tail"])
def test_split_rebuilds_content(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    lines = df.select(split_lines("t").alias("l")).collect()[0]["l"]
    assert len(lines) == df.select(count_lines("t")).collect()[0][0]
    # Python's readlines uses the same three line ends for text read with newline=''.
    import io

    expected = [ln.rstrip("\r\n") for ln in io.StringIO(text, newline="").readlines()]
    assert lines == expected


def test_report_sentence(spark):
    df = spark.createDataFrame([("b/x.txt", "one\ntwo")], "path string, content string")
    assert X.line_report(df).collect()[0]["message"] == "The file has 2 lines."


def _objects(spark):
    rows = [
        ("bk/results_a.txt", "skip me\n"),
        ("bk/sub/results_a.txt", "kept\n"),
        ("bk/a b+c%20d.txt", "x\ny"),
        ("bk/_hidden.txt", "\x0bz"),
        ("bk/empty.txt", ""),
    ]
    return spark.createDataFrame(rows, "path string, content string")


def test_arrival_reports_skip_own_results(spark):
    got = {r["path"]: (r["line_count"], r["result_path"], r["message"]) for r in X.arrival_reports(_objects(spark)).collect()}
    assert "bk/results_a.txt" not in got
    assert got["bk/sub/results_a.txt"] == (1, "bk/results_sub/results_a.txt", "File sub/results_a.txt contains 1 lines")
    assert got["bk/_hidden.txt"][0] == 2
    assert got["bk/empty.txt"][0] == 0


def test_arrival_stream_survives_restart(spark, tmp_out):
    landing = FileTopic(spark, f"{tmp_out}/landing", "path string, content string")
    objects = _objects(spark)
    landing.publish(objects.limit(2))
    store, out, ck = f"{tmp_out}/store", f"{tmp_out}/out", f"{tmp_out}/ck"
    write_arrival_reports(landing.subscribe(), store, out, ck)
    landing.publish(objects.subtract(objects.limit(2)))
    write_arrival_reports(landing.subscribe(), store, out, ck)  # restart from the checkpoint
    reports = read_reports(spark, out).collect()
    assert sorted(r["path"] for r in reports) == sorted(r["path"] for r in X.arrival_reports(objects).collect())
    for r in reports:
        with open(f"{store}/{r['result_path']}", encoding="utf-8") as file:
            assert file.read() == r["message"]


def test_notifications_resolve_and_report_missing(spark, tmp_out):
    queue = FileTopic(spark, f"{tmp_out}/queue", "event_id string, value binary")
    msgs = spark.createDataFrame(
        [("1", "bk/a b+c%20d.txt"), ("2", "bk/gone/x.txt"), ("2", "bk/gone/x.txt"), ("3", "bk/empty.txt")],
        "event_id string, path string",
    ).select("event_id", F.encode("path", "UTF-8").alias("value"))
    queue.publish(msgs)
    look_up = lambda paths: _objects(spark).join(paths, "path", "left_semi")
    write_notified_counts(queue.subscribe(files_per_trigger=1), look_up, f"{tmp_out}/o", f"{tmp_out}/c")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_out}/o").select("event_id", "path", "line_count", "status").collect())
    assert got == [
        ("1", "bk/a b+c%20d.txt", 2, "ok"),
        ("2", "bk/gone/x.txt", None, "missing"),
        ("2", "bk/gone/x.txt", None, "missing"),
        ("3", "bk/empty.txt", 0, "ok"),
    ]


def test_notified_objects_may_come_late(spark, tmp_out):
    """An object stored between two runs is found; one that is gone is reported."""
    queue, store = FileTopic(spark, f"{tmp_out}/queue", "event_id string, value binary"), f"{tmp_out}/store"

    def notify(event, path):
        queue.publish(spark.createDataFrame([(event, path.encode())], "event_id string, value binary"))
        rows = notified_line_counts_job(queue, store, f"{tmp_out}/o", f"{tmp_out}/c").collect()
        return {row.event_id: (row.line_count, row.status) for row in rows}

    os.makedirs(f"{store}/bk")
    assert notify("1", "bk/_a b.txt") == {"1": (None, "missing")}
    with open(f"{store}/bk/_a b.txt", "w", encoding="utf-8") as file:
        file.write("x\ny")
    assert notify("2", "bk/_a b.txt") == {"1": (None, "missing"), "2": (2, "ok")}


def test_read_stored_files(spark, tmp_out):
    root = f"{tmp_out}/store"
    os.makedirs(f"{root}/bk/sub")
    with open(f"{root}/bk/sub/a b+c.txt", "w", newline="") as fh:
        fh.write("l1\r\nl2\rl3")
    got = read_text_objects(spark, root).collect()
    assert [(r["path"], r["content"]) for r in got] == [("bk/sub/a b+c.txt", "l1\r\nl2\rl3")]
