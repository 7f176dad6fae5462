from sluice.operators.clicks import click_histogram
from sluice.plans import clicks as click_plans

from .helpers import assert_matches_check


def test_slots_and_invalid_times(spark):
    rows = [
        ("u1", "2024-01-01 00:00:00", None),
        ("u1", "2024-01-01 05:59:59", None),
        ("u2", "2024-01-01T06:00:00", None),
        ("u3", " 2024-01-01 11:59:59.250 ", None),
        ("u3", "2024-01-01 11:59:59.123456789012", None),
        ("u4", "2024-01-01", None),  # bare date is midnight
        ("u5", "2024-01-01 12:00:00", None),
        ("u6", "2024-01-01 18:00:00", None),
        ("u6", "2024-01-01 23:59:59", None),
        ("u7", "15/04/2024 10:22", None),
        ("u8", "2024-02-30 10:00:00", None),
        ("u9", "NA", None),
        ("u9", "  ", None),
        ("u9", None, None),
        ("u9", "2024-1-01 10:00:00", None),
    ]
    df = spark.createDataFrame(rows, "id string, timestamp string, date string")
    got = [tuple(r) for r in click_histogram(df).collect()]
    assert got == [
        ("00-06", 3),
        ("06-12", 3),
        ("12-18", 1),
        ("18-24", 2),
        ("Invalid timestamp", 6),
    ]


def test_counts_sum_to_rows(spark, sf01):
    df = click_plans.click_histogram(spark, sf01)
    total = spark.read.parquet(f"{sf01}/click_log.parquet").count()
    assert sum(r["count"] for r in df.collect()) == total


def test_matches_check(spark, sf01):
    assert_matches_check(click_plans.click_histogram(spark, sf01), sf01, "click_histogram")


def test_csv_in_tsv_out(spark, tmp_out):
    src = f"{tmp_out}/clicks.csv"
    with open(src, "w") as fh:
        fh.write("id,timestamp,date\nu1,2024-01-01 01:00:00,2024-01-01\nu2,bad,2024-01-01\n")
    out = f"{tmp_out}/report"
    click_plans.click_histogram_job(spark, src, out)
    back = spark.read.option("sep", "\t").option("header", True).csv(out)
    assert back.count() == 2
    assert [tuple(r) for r in back.collect()] == [("00-06", "1"), ("Invalid timestamp", "1")]
