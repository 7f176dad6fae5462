import os

from sluice.operators.numbering import number_rows


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_numbering_is_consecutive_with_skewed_order(spark):
    # One key holds most rows; ties on the first column are broken by a unique id.
    df = spark.range(0, 5000).selectExpr("id", "case when id % 10 < 7 then 'hot' else concat('k', id % 13) end as key")
    got = number_rows(df, ["key", "id"], "n", partitions=7).collect()
    assert sorted(r["n"] for r in got) == list(range(1, 5001))
    ordered = sorted(got, key=lambda r: (r["key"], r["id"]))
    assert [r["n"] for r in ordered] == list(range(1, 5001))


def test_file_arrivals_and_lines(spark, tmp_out):
    from sluice.plans.texts import stream_line_reports_job
    from sluice.sources.texts import read_text_lines, read_text_objects, stream_file_events
    from sluice.streaming.topics import run_through

    store = f"{tmp_out}/store"
    os.makedirs(f"{store}/bk/sub")
    _write(f"{store}/bk/a b.txt", "one\ntwo\r\nthree")
    _write(f"{store}/bk/results_a.txt", "File a contains 3 lines")
    _write(f"{store}/bk/sub/results_x.txt", "x\fy")
    lines = sorted((r["path"], r["line"]) for r in read_text_lines(spark, store).collect())
    assert lines[:3] == [("bk/a b.txt", "one"), ("bk/a b.txt", "three"), ("bk/a b.txt", "two")]

    def arrived():
        events = stream_file_events(spark, store, f"{tmp_out}/ev_log", files_per_trigger=2)
        run_through(events.writeStream.format("parquet").option("path", f"{tmp_out}/ev"), f"{tmp_out}/ev_ck", spark)
        return sorted((r["name"], r["length"]) for r in spark.read.parquet(f"{tmp_out}/ev").collect())

    first = [("bk/a b.txt", 14), ("bk/results_a.txt", 23), ("bk/sub/results_x.txt", 3)]
    assert arrived() == first
    _write(f"{store}/bk/_h.txt", "hidden\n")
    _write(f"{store}/bk/e.txt", "")
    assert arrived() == arrived() == sorted([*first, ("bk/_h.txt", 7), ("bk/e.txt", 0)])
    assert ("bk/_h.txt", "hidden") in [tuple(r) for r in read_text_lines(spark, store).collect()]
    want = {"bk/a b.txt": 3, "bk/sub/results_x.txt": 2, "bk/_h.txt": 1, "bk/e.txt": 0}
    assert {r["path"] for r in read_text_objects(spark, store).collect()} == {*want, "bk/results_a.txt"}
    out = stream_line_reports_job(spark, store, f"{tmp_out}/rep")
    assert {r["path"]: r["line_count"] for r in out.collect()} == want
    with open(f"{store}/bk/results_a b.txt", encoding="utf-8") as file:
        assert file.read() == "File a b.txt contains 3 lines"
    _write(f"{store}/bk/new.txt", "n\n")
    for _ in range(2):  # the second time nothing has arrived
        out = stream_line_reports_job(spark, store, f"{tmp_out}/rep")
        assert {r["path"]: r["line_count"] for r in out.collect()} == want | {"bk/new.txt": 1}


def test_paths_keep_repeated_folder_names(spark, tmp_out):
    from sluice.sources.texts import read_text_objects

    store = f"{tmp_out}/store"
    inner = f"bk{store}"  # the whole root path appears again below the root
    os.makedirs(f"{store}/{inner}")
    _write(f"{store}/{inner}/x.txt", "a\n")
    assert [r["path"] for r in read_text_objects(spark, store).collect()] == [f"{inner}/x.txt"]


def test_emit_results_memory_sink(spark, tmp_out):
    from sluice.streaming.topics import FileTopic, emit_results

    topic = FileTopic(spark, f"{tmp_out}/topic", "value string")
    topic.publish(spark.createDataFrame([("a",), ("b",)], "value string"))
    query = emit_results(topic.subscribe(), format="memory")
    query.processAllAvailable()
    query.stop()
    assert sorted(r["value"] for r in spark.table("results").collect()) == ["a", "b"]
    assert emit_results(spark.createDataFrame([("c",)], "value string")) is None
