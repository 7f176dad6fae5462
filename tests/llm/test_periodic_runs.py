"""Periodic runs against a search of every stretch."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm.periodic_runs import Run, collapsed, find_runs, lag_scan, report_runs

from .conftest import ODD_ROWS


def plain_runs(words):
    """Every run, from the definition: for each period, stretches that can't grow."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((Run(*at, period) for at, period in found.items()), key=lambda run: (run.start, run.period))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), max_size=4))
def test_runs_of_few_words(texts):
    assert find_runs(texts) == [plain_runs(words) for words in texts]


def test_runs_among_other_words():
    draw = random.Random(5)
    texts = []
    for _ in range(200):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += [b"%d" % draw.randint(0, 30) for _ in range(draw.randint(0, 20))]
            period = [b"%d" % draw.randint(0, 9) for _ in range(draw.randint(1, 9))]
            words += (period * 8)[: draw.randint(1, 6 * len(period))]
        texts.append(words)
    assert find_runs(texts) == [plain_runs(words) for words in texts]


def test_long_runs_end_the_scan_early():
    words = np.zeros(200_000, np.int64)
    assert list(lag_scan(words)) == [Run(0, 200_000, 1)]
    words[-3:] = 1
    assert list(lag_scan(words)) == [Run(0, 199_997, 1)]


def test_collapsed():
    words = b"x a b a b a b a b a y".split()
    assert find_runs([words]) == [[Run(1, 9, 2)]]
    assert collapsed(words, [Run(1, 9, 2)]) == b"x a b y"


def test_odd_rows(odd_docs, no_docs):
    rows = report_runs(odd_docs).collect()
    assert len(rows) == len(ODD_ROWS)
    texts = {i: (text or "").encode().split() for i, text, _ in ODD_ROWS}
    for row in rows:
        runs = plain_runs(texts[row.doc_id]) if row.doc_id != 6 else [Run(0, 30_000, 1)]
        lines = "".join(f"{run.start},{run.length},{run.period}\n" for run in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(texts[row.doc_id], runs)).hexdigest()
        assert (row.start is None) == (not runs)
    assert report_runs(no_docs).count() == 0


def test_strongest_run(spark):
    text = "q " + "a b c " * 5 + "z " + "u v " * 5 + "y " + "t " * 5
    row = report_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 15, 3, 5000)
