"""Passages that say the same words over and over, by recursive frequency splitting.

A run is a longest stretch of words that repeats its first ``period`` words, four
times at least and over six words at least. So each of its words occurs four times
in it. A word that is rarer than that within its segment lies in no run and splits
the segment; the parts are counted anew until no word splits them. The few segments
left are scanned lag by lag: words that equal those ``lag`` places on make up the
runs of that period.

Texts are handled a few megabytes at a time: one count covers all segments of all
their texts, and no step compares words of different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.gather import Numbering, offsets, slices
from sluice.llm.texts import whole_text

#: The fewest words of a run, and how often it says its period at least.
LEAST_WORDS, LEAST_TIMES = 6, 4


class Run(NamedTuple):
    """``length`` words from word ``start``, each equal to the one ``period`` before it."""

    start: int
    length: int
    period: int


def dense_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Where the stretches lie in which every word is frequent enough for a run.

    ``words`` are word numbers and ``texts`` says which text each belongs to; a
    stretch is within one text.
    """
    places, within = np.arange(len(words)), texts.astype(np.int64)
    while len(places):
        _, which, counts = np.unique(within * (1 + int(words.max())) + words[places], return_inverse=True, return_counts=True)
        often = counts[which] >= LEAST_TIMES
        cut = np.flatnonzero((np.diff(places[often]) != 1) | (np.diff(within[often]) != 0)) + 1
        edges = np.concatenate(([0], cut, [often.sum()]))
        sizes = np.diff(edges)
        if often.all():
            return [(int(places[a]), int(places[a]) + int(n)) for a, n in zip(edges[:-1], sizes) if n >= LEAST_WORDS]
        long_enough = np.repeat(sizes >= LEAST_WORDS, sizes)
        places, within = places[often][long_enough], np.repeat(np.arange(len(sizes)), sizes)[long_enough]
    return []


def lag_scan(words: np.ndarray) -> Iterator[Run]:
    """All runs of a segment, shortest period first.

    A run holds four words in a row of every ``lag``-th word, so most lags end after
    that look. Runs of different periods share fewer words than both periods
    together; a longer period therefore needs two periods of words outside any run
    that is known, which bounds the lags still to try.
    """
    known, lag, last = set(), 1, len(words) // LEAST_TIMES
    while lag <= last:
        spaced = words[::lag]
        same = spaced[1:] == spaced[:-1]
        if (same[2:] & same[1:-1] & same[:-2]).any():
            breaks = np.flatnonzero(words[lag:] != words[:-lag])
            edges = np.concatenate(([-1], breaks, [len(words) - lag]))
            lengths = np.diff(edges) - 1 + lag
            for at in np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_TIMES * lag)).tolist():
                start, length = int(edges[at]) + 1, int(lengths[at])
                if (start, length) not in known:  # else the period is a multiple of the run's own
                    known.add((start, length))
                    last = min(last, (len(words) - length) // 2)
                    yield Run(start, length, lag)
        lag += 1


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join(words[i] for i in np.flatnonzero(~dropped).tolist())


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and then period."""
    starts = offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    words = Numbering().of([word for text in texts for word in text])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    runs: list[list[Run]] = [[] for _ in texts]
    for first, end in dense_segments(words, owner):
        text = int(owner[first])
        shift = first - int(starts[text])
        runs[text] += [run._replace(start=run.start + shift) for run in lag_scan(words[first:end])]
    return [sorted(found, key=lambda run: (run.start, run.period)) for found in runs]


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _batch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            split = [text.as_buffer().to_pybytes().split() for text in texts]
            found = find_runs(split)
            columns = {
                "id": batch.column("id").slice(done, len(texts)),
                "runs": pa.array([[run._asdict() for run in runs] for runs in found], _RUNS),
                "collapsed": pa.array([collapsed(*row).decode() for row in zip(split, found)], pa.string()),
            }
            done += len(texts)
            yield pa.RecordBatch.from_pydict(columns)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for each input row: the runs of its text by start and
    then period, and the text cut to one period of each.

    Words are stretches without ASCII white space, numbered from 0 and compared byte
    for byte; ``collapsed`` joins those kept by single spaces. A null text counts as
    empty: no runs, and an empty text. Repeated rows are handled each; an empty table
    gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    return texts.mapInArrow(_batch_runs, f"id {texts.schema['id'].dataType.simpleString()}, {FOUND}")


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, the first one of equals; null if
    there is none. Compares lengths times periods, so nothing is rounded."""

    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)


def report_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: its id, ``n_runs``, the strongest run (null without
    runs) and digests of all runs and of the collapsed text."""

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *[run[name].cast("string") for name in Run._fields]), F.lit("\n"))

    return (
        periodic_runs(docs, id_col, text_col)
        .withColumn("best", strongest(F.col("runs")))
        .select(
            F.col("id").alias(id_col),
            F.size("runs").cast("long").alias("n_runs"),
            *[F.col("best")[name].alias(name) for name in Run._fields],
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
        )
    )
