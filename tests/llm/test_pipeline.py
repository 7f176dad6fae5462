"""The corpus pipeline from end to end on a small folder of tables."""

import os
import random

import tiktoken

import corpus_pipeline
from sluice.llm.byte_pairs import RANK_FILE, SPLIT_PATTERN, parse_ranks

LAWFUL = "the council met on monday to hear about the new bridge over the river and its cost"


def test_each_stage_takes_effect(spark, tmp_out):
    item = "which planet of our system has the most moons that we know of today. it is the planet saturn"
    draw = random.Random(9)
    rude = [" ".join(draw.sample([*LAWFUL.split(), "grobnak", f"row{i}", f"step{i * 7}"], 20)) for i in range(40)]
    fine = [" ".join(draw.sample(["birds", "trees", "town", "book", "page", "story", *LAWFUL.split()], 20)) for _ in range(40)]
    texts = [*rude, *fine, LAWFUL, LAWFUL.upper(), f"{fine[3]} {item}", None, ""]
    docs = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    root = os.path.join(tmp_out, "tables")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, columns).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i < 40)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    done = corpus_pipeline.run(spark, root)
    assert done.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = {r.doc_id: r for r in done.collect()}
    assert set(rows) == {*range(40, 80), 81, 84}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(file.read()), special_tokens={})
    assert all(r.decoded == (r.text or "") and r.ids == library.encode_ordinary(r.text or "") for r in rows.values())


def test_empty_tables(spark, tmp_out):
    root = os.path.join(tmp_out, "tables")
    empty = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, columns in empty.items():
        spark.createDataFrame([], columns).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
