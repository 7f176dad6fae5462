import io
import random

from pyspark.sql import functions as F

from sluice.functions.lines import WIDE_LINE_END, count_lines, split_lines
from sluice.operators import ticks as T
from sluice.operators.clicks import click_histogram

BREAKS = ["\n", "\r", "\r\n", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x85", " ", " "]


def _random_texts(n, seed=11):
    rng = random.Random(seed)
    alphabet = ["a", "é", "😀", " "] + BREAKS
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_line_counts_agree_with_python(spark):
    texts = _random_texts(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select(
        "i", count_lines("t").alias("plain"), count_lines("t", WIDE_LINE_END).alias("wide"), split_lines("t").alias("parts")
    ).collect()
    for r in got:
        t = texts[r["i"]]
        plain = io.StringIO(t, newline="").readlines()
        assert r["plain"] == len(plain)
        assert r["wide"] == len(t.splitlines())
        assert r["parts"] == [ln.rstrip("\r\n") if ln.endswith(("\r", "\n")) else ln for ln in plain]


def test_histogram_counts_sum_to_rows(spark, sf001):
    clicks = spark.read.parquet(f"{sf001}/click_log.parquet")
    assert click_histogram(clicks).agg(F.sum("count")).collect()[0][0] == clicks.count()
