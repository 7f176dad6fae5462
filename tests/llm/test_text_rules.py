"""Quality rules against plain Python."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm.text_rules import FEW_WORDS, PASSAGE, REPEATED_PASSAGES, RULES, SYMBOL, WORD, Rule, judge_texts, ruled_documents, text_measures

from .conftest import ODD_ROWS


def plain_measures(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    passages = [tuple(words[i : i + PASSAGE]) for i in range(len(words) - PASSAGE + 1)]
    found = Counter(passages)
    repeated = {i + k for i, passage in enumerate(passages) if found[passage] > 1 for k in range(PASSAGE)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(SYMBOL, text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def assert_measures(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for row in rows.select("text", text_measures(F.col("text")).alias("found")).collect():
        want = plain_measures(row.text)
        assert {name: row.found[name] for name in want} == want, row.text


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\t\r#é\x85 ", max_size=120), max_size=30))
def test_measures_of_any_text(spark, texts):
    assert_measures(spark, texts)


def test_measures_of_repeated_passages(spark):
    line = "one two three four five six seven eight"
    assert_measures(spark, [line, f"{line} {line}", f"{line} x {line} {line} y", "go " * 9, "go " * 8, f"{line}\n{line}\n\n \n{line}"])


def test_odd_rows(odd_docs, no_docs):
    judged = judge_texts(odd_docs)
    assert judged.columns == [*odd_docs.columns, "measures", "failed"]
    rows = judged.collect()
    assert len(rows) == len(ODD_ROWS)
    for row in rows:
        want = plain_measures(row.text)
        assert {name: row.measures[name] for name in want} == want
        assert (FEW_WORDS in row.failed) == (want["n_words"] < 20)
        assert (REPEATED_PASSAGES in row.failed) == (100 * want["n_repeat_words"] > 30 * want["n_words"])
    assert judge_texts(no_docs).count() == 0
    assert judge_texts(judged.select("text", F.lit("mine").alias("failed"))).columns == ["text", "failed", "measures"]


def test_each_rule_has_two_bounds(spark):
    rules = [Rule("short", "n_words", None, 2, 3), Rule("share", "n_symbols", "n_words", 50, 100)]
    texts = ["", "#", "# a", "# # b", "# # # #", "a b c d", "##### a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {row.text: row.failed for row in judge_texts(rows, rules).collect()}
    assert found == {
        "": ["short"], "#": ["short"], "# a": [], "# # b": [], "# # # #": ["short"], "a b c d": ["short", "share"], "##### a": ["share"]
    }


def test_documents(spark, tmp_out):
    prose = "The cat and the dog went to the old house by the river, and it was late in the day for them."
    texts = {1: prose, 2: None, 3: f"{prose}\n" * 3, 4: "BUY!! " * 3 + "".join(f"w{i}!! " for i in range(40))}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    rows = {row.doc_id: row for row in ruled_documents(spark, tmp_out).collect()}
    for i, text in texts.items():
        want = plain_measures(text)
        del want["n_lines"]
        assert {name: rows[i][name] for name in want} == want
    assert {i: (row.base_failed, row.kept) for i, row in rows.items()} == {
        1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False)
    }
    assert {"exclamations", "stop words"} <= set(rows[4].failed)
    assert all(rule.name for rule in RULES)
