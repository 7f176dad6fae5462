"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text, or its share of another measure: words,
characters in words, symbols, stop words, repeated lines and passages. The rules
are plain data; ``failed_rules`` turns any table of them into one expression. The
measures and the verdict use built-in functions alone and no shuffle, so the work
is one scan however the texts are spread.

Words are stretches without ASCII white space. A passage of eight words is
repeated when its 64-bit hash occurs twice in the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import whole_text
from sluice.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words in a passage whose second occurrence counts as a repetition.
PASSAGE = 8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as are this was be by at or from "
    "der die das und ist von zu mit den nicht ein eine auf sich es im dem auch "
    "le la les de des et est un une du en que qui dans pour pas sur au il elle "
    "el los las y un una que es por con del se no para su al lo como"
).split()


class Rule(NamedTuple):
    """Keeps texts whose measure is from ``least`` to ``most``; with ``per``, the
    measure in hundredths of that other measure."""

    name: str
    measure: str
    per: str | None
    least: int | None
    most: int | None


FEW_WORDS, REPEATED_PASSAGES = "few words", "repeated passages"

RULES = (
    Rule(FEW_WORDS, "n_words", None, 20, None),
    Rule(REPEATED_PASSAGES, "n_repeat_words", "n_words", None, 30),
    Rule("word length", "word_chars", "n_words", 250, 1200),
    Rule("symbols", "n_symbols", "n_words", None, 10),
    Rule("exclamations", "n_exclamations", "n_words", None, 20),
    Rule("stop words", "n_stop_words", "n_words", 4, None),
    Rule("words without letters", "n_letterless", "n_words", None, 40),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 30),
    Rule("cut lines", "n_cut_lines", "n_lines", None, 50),
)


def failed_rules(rules: Sequence[Rule], measures: Column) -> Column:
    """The names of the rules that a struct of measures breaks, in table order. A
    share of nothing breaks no rule."""

    def broken(rule: Rule) -> Column:
        value, unit = measures[rule.measure], F.lit(1)
        if rule.per:
            value, unit = value * 100, measures[rule.per]
        low = F.lit(False) if rule.least is None else value < unit * rule.least
        high = F.lit(False) if rule.most is None else value > unit * rule.most
        return low | high

    return F.array_compact(F.array(*[F.when(broken(rule), rule.name) for rule in rules], F.lit(None).cast("string")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once. As a variable of a lambda it can't
    be copied to each place that reads it, which plans do with columns."""
    return F.transform(F.array(value), use)[0]


def _covered(places: Column) -> Column:
    """How many words the passages at these sorted starts cover together."""
    return F.aggregate(
        places,
        F.struct(F.lit(-PASSAGE).alias("last"), F.lit(0).alias("words")),
        lambda done, at: F.struct(
            at.alias("last"), (done["words"] + F.least(at - done["last"], F.lit(PASSAGE))).alias("words")
        ),
        lambda done: done["words"],
    )


def _repeated_words(words: Column) -> Column:
    """How many words lie in passages found twice or more."""

    def passages(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - PASSAGE)
        return F.transform(starts, lambda at: F.xxhash64(*[F.get(hashes, at + i) for i in range(PASSAGE)]))

    def repeats(ordered: Column) -> Column:
        def twice(passage: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["value"] for step in (-1, 1))
            return F.coalesce(passage["value"] == before, F.lit(False)) | F.coalesce(passage["value"] == after, F.lit(False))

        return _covered(F.sort_array(F.transform(F.filter(ordered, twice), lambda passage: passage["at"])))

    def found(values: Column) -> Column:
        placed = F.transform(values, lambda value, at: F.struct(value.alias("value"), at.alias("at")))
        some = F.size(F.array_distinct(values)) < F.size(values)
        return F.when(some, _once(F.sort_array(placed), repeats)).otherwise(0)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) > PASSAGE, _once(_once(hashes, passages), found)).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of the measures named in ``RULES``, all long. A null text has none of
    anything, as an empty one."""
    text = whole_text(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def measured(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
            "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))),
            "n_letterless": F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_cut_lines": F.size(F.filter(lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*$"))),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in measures.items()])

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return _once(words, lambda words: _once(lines, lambda lines: measured(words, lines)))


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Add ``measures`` and ``failed``, the names of the rules that a text breaks.

    Repeated rows are judged alike, and an empty table gives an empty result. Columns
    that have these two names already are replaced.
    """
    return docs.withColumn("measures", text_measures(F.col(text_col))).withColumn("failed", failed_rules(rules, F.col("measures")))


def ruled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    judged = judge_texts(read_table(spark, root, "documents").select("doc_id", "text"))
    of = F.col("measures")
    return judged.select(
        "doc_id",
        *[of[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.arrays_overlap("failed", F.array(F.lit(FEW_WORDS), F.lit(REPEATED_PASSAGES))).alias("base_failed"),
        (F.size("failed") == 0).alias("kept"),
        "failed",
    )
