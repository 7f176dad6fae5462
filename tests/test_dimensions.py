import datetime as dt

from sluice.operators import dimensions as D
from sluice.plans import dimensions as plans

d = dt.date
DIM = "idx bigint, name string, dob date, start_date date, end_date date"
CHG = "change_seq bigint, name string, dob date, batch_date date"
RUN = d(2024, 6, 20)


def _dim(spark, rows):
    return spark.createDataFrame(rows, DIM)


def _changes(spark, rows):
    return spark.createDataFrame(rows, CHG)


def _base(spark):
    return _dim(
        spark,
        [
            (1, "oak", d(1970, 2, 3), d(2020, 1, 1), d(2022, 3, 25)),
            (2, "oak", d(1970, 3, 2), d(2022, 3, 25), D.OPEN_END),
            (7, "elm", d(1981, 7, 14), d(2021, 5, 1), D.OPEN_END),
        ],
    )


def test_merge_closes_and_opens(spark):
    changes = _changes(spark, [(1, "oak", d(1970, 3, 2), RUN), (2, "ash", d(1999, 11, 30), RUN)])
    got = sorted(tuple(r) for r in D.scd2_merge(_base(spark), changes, RUN).collect())
    assert got == [
        (1, "oak", d(1970, 2, 3), d(2020, 1, 1), d(2022, 3, 25)),
        (2, "oak", d(1970, 3, 2), d(2022, 3, 25), RUN),
        (7, "elm", d(1981, 7, 14), d(2021, 5, 1), D.OPEN_END),
        (8, "ash", d(1999, 11, 30), RUN, D.OPEN_END),
        (9, "oak", d(1970, 3, 2), RUN, D.OPEN_END),
    ]


def test_arrival_order_numbers_by_sequence(spark):
    changes = _changes(spark, [(1, "oak", d(1970, 3, 2), RUN), (2, "ash", d(1999, 11, 30), RUN)])
    merged = D.scd2_merge(_base(spark), changes, RUN, order="change_seq", open_end=D.ARRIVAL_OPEN_END)
    new = {r["name"]: (r["idx"], r["end_date"]) for r in merged.filter("start_date = date'2024-06-20'").collect()}
    assert new == {"oak": (8, D.ARRIVAL_OPEN_END), "ash": (9, D.ARRIVAL_OPEN_END)}


def test_empty_dimension_starts_at_one(spark):
    changes = _changes(spark, [(5, "b", None, RUN), (6, "a", None, RUN)])
    got = sorted((r["idx"], r["name"]) for r in D.scd2_merge(_dim(spark, []), changes, RUN).collect())
    assert got == [(1, "a"), (2, "b")]


def test_empty_changes_change_nothing(spark):
    got = sorted(tuple(r) for r in D.scd2_merge(_base(spark), _changes(spark, []), RUN).collect())
    assert got == sorted(tuple(r) for r in _base(spark).collect())


def test_null_and_repeated_keys(spark):
    changes = _changes(
        spark,
        [(1, None, d(2000, 1, 1), RUN), (2, "elm", d(1990, 1, 1), RUN), (3, "elm", d(1991, 1, 1), RUN)],
    )
    merged = D.scd2_merge(_base(spark), changes, RUN)
    assert merged.count() == 4
    new = merged.filter("idx = 8").collect()[0]
    assert (new["name"], new["dob"]) == ("elm", d(1991, 1, 1))
    assert merged.filter("name is null").count() == 0


def test_null_dates_never_change(spark):
    dim = _dim(spark, [(3, "fir", None, d(2020, 1, 1), None)])
    merged = D.scd2_merge(dim, _changes(spark, [(1, "fir", None, RUN)]), RUN)
    assert merged.filter("idx = 3").collect()[0]["end_date"] is None


def test_successive_merges_resume(spark, tmp_out):
    changes = _changes(
        spark,
        [
            (1, "oak", d(1970, 3, 2), d(2024, 6, 20)),
            (2, "ash", d(1999, 11, 30), d(2024, 6, 21)),
            (3, "oak", d(1970, 3, 3), d(2024, 6, 22)),
        ],
    )
    out = f"{tmp_out}/history"
    first = sorted(tuple(r) for r in plans.successive_merges(spark, _base(spark), changes, out).collect())
    again = sorted(tuple(r) for r in plans.successive_merges(spark, _base(spark), changes, out).collect())
    assert first == again
    rows = {r[0]: r for r in first}
    assert rows[2][4] == d(2024, 6, 20)
    assert rows[8] == (8, "oak", d(1970, 3, 2), d(2024, 6, 20), d(2024, 6, 22))
    assert rows[9] == (9, "ash", d(1999, 11, 30), d(2024, 6, 21), D.OPEN_END)
    assert rows[10] == (10, "oak", d(1970, 3, 3), d(2024, 6, 22), D.OPEN_END)


def test_sql_merge_equals_dataframe_merge(spark, sf001):
    a = sorted(tuple(r) for r in plans.scd2_merge(spark, sf001).collect())
    b = sorted(tuple(r) for r in plans.scd2_merge_sql(spark, sf001).collect())
    assert a == b


def test_history_invariants(spark, sf001):
    merged = plans.scd2_merge(spark, sf001)
    assert merged.count() == merged.select("idx").distinct().count()
    raw = plans.D.parse_dimension(spark.read.parquet(f"{sf001}/person_dim.parquet"))
    changed = {r["name"] for r in spark.read.parquet(f"{sf001}/person_updates.parquet").collect() if r["name"] is not None}
    before = {r["idx"]: tuple(r) for r in raw.collect()}
    for r in merged.collect():
        if r["idx"] in before and r["name"] not in changed:
            assert tuple(r) == before[r["idx"]]


def test_validation_partitions_rows(spark, sf001, tmp_out):
    counts = plans.validate_person_dim_job(spark, sf001, f"{tmp_out}/dim")
    total = spark.read.parquet(f"{sf001}/person_dim.parquet").count()
    assert counts["valid"] + counts["quarantined"] == total
    assert counts["quarantined"] > 0


def test_export_writes_day_first_dates(spark, tmp_out):
    plans.export_history(_base(spark), f"{tmp_out}/csv")
    back = spark.read.option("header", True).csv(f"{tmp_out}/csv")
    assert sorted(r["end_date"] for r in back.collect()) == ["25-03-2022", "31-12-9999", "31-12-9999"]


def test_one_pass_replay_equals_successive_merges(spark, sf01, tmp_out):
    dim = D.parse_dimension(spark.read.parquet(f"{sf01}/person_dim.parquet"))
    changes = spark.read.parquet(f"{sf01}/person_updates.parquet")
    one_pass = sorted(tuple(r) for r in D.replay_change_sets(dim, changes).collect())
    stepwise = sorted(tuple(r) for r in plans.successive_merges(spark, dim, changes, f"{tmp_out}/h").collect())
    assert one_pass == stepwise


def _random_case(seed):
    import random

    rng = random.Random(seed)
    names = ["oak", "elm", "ash", "Oak", "oak ", None, "fir", "yew"]
    dim, idx = [], 0
    for name in names:
        start = d(2019, 1, 1)
        for _ in range(rng.randint(0, 3)):
            idx += rng.randint(1, 3)
            end = rng.choice([d(2020, 5, 11), d(2024, 6, 20), D.OPEN_END, None, d(2024, 7, 1)])
            dim.append((idx, name, None, start, end))
    changes = [(i, rng.choice(names), None, RUN) for i in range(rng.randint(0, 9))]
    return dim, changes


def test_merge_invariants_on_random_cases(spark):
    for seed in range(4):
        dim_rows, change_rows = _random_case(seed)
        dim, changes = _dim(spark, dim_rows), _changes(spark, change_rows)
        merged = [tuple(r) for r in D.scd2_merge(dim, changes, RUN).collect()]
        keys = {c[1] for c in change_rows if c[1] is not None}
        ids = [r[0] for r in merged]
        assert len(ids) == len(set(ids))
        assert len(merged) == len(dim_rows) + len(keys)
        before = {r[0]: r for r in dim_rows}
        for r in merged:
            if r[0] in before:
                old = before[r[0]]
                if r[1] in keys and old[4] is not None and old[4] > RUN:
                    assert r[4] == RUN
                else:
                    assert r == old
        opened = [r for r in merged if r[0] not in before]
        assert sorted(r[1] for r in opened) == sorted(keys)
        top = max([r[0] for r in dim_rows], default=0)
        assert sorted(r[0] for r in opened) == list(range(top + 1, top + 1 + len(keys)))
        assert all(r[3] == RUN and r[4] == D.OPEN_END for r in opened)


def test_validation_reasons(spark):
    raw = spark.createDataFrame(
        [
            (1, "oak", None, "01-02-2020", "10-12-2099"),
            (2, None, None, "01-02-2020", "10-12-2099"),
            (3, "elm", None, "2020-02-01", "10-12-2099"),
            (4, "ash", None, "01-02-2020", "31-02-2023"),
            (5, "fir ", None, "29-02-2024", None),
        ],
        "idx bigint, name string, dob date, start_date string, end_date string",
    )
    valid, quarantined = D.validate_dimension(raw)
    assert [tuple(r) for r in valid.collect()] == [(1, "oak", None, d(2020, 2, 1), d(2099, 12, 10))]
    reasons = {r["idx"]: r["reason"] for r in quarantined.collect()}
    assert reasons == {
        2: "missing name",
        3: "unparseable start_date",
        4: "unparseable end_date",
        5: "unparseable end_date",
    }
    assert quarantined.columns == raw.columns + ["reason"]
