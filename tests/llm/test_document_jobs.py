"""The jobs over a documents table, column by column against plain Python."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter
from zlib import crc32

import pytest
import tiktoken
import tokenizers
import xxhash

from sluice.llm import byte_pairs, exact_dedup, language_model, licenses, quality, simhash, token_counts, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def made_up_texts() -> list[str | None]:
    """Invented texts: copies in other cases, near copies, odd white space, licence phrases."""
    draw = random.Random(12)
    words = "river town Bridge ÉTÉ 東京 page-7 It's cc by General public license all rights reserved grobnak x y".split(" ")
    texts = [draw.choice([" ", "  ", "\n", "\t"]).join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(60)]
    near = " ".join(f"w{i}" for i in range(1500))
    texts += [texts[3].upper(), texts[3].translate(LOWER), texts[5], near, near + " end", near.replace("w700 ", "")]
    return [*texts, None, "", " \n\x0b", "été", "ÉTÉ", "one two", "word " * 3000, "CC BY. cc\x0bby cc by by"]


@pytest.fixture(scope="module")
def texts():
    return {7 * i + 3: text for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("town" in (t or "")), int("grobnak" in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows(job, spark, root, *columns):
    found = job(spark, root).select("doc_id", *columns).collect()
    assert len(found) == len({r.doc_id for r in found})
    return {r.doc_id: tuple(r)[1:] for r in found}


def test_copies(spark, root, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(text.encode())) for text, ids in groups.items() for i in ids}
    assert rows(exact_dedup.copy_groups, spark, root, "keep_id", "group_size", "kept", "text_sha256") == want


def test_near_copies(spark, root, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    want = {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert rows(simhash.near_copy_groups, spark, root, "fingerprint", "component_id") == want


def test_token_counts(spark, root, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, token_counts.TOKENIZER_FILE))
    library.no_truncation()
    library.no_padding()
    want = {}
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[i] = len((text or "").encode()), n, n > 2048
    assert rows(token_counts.document_tokens, spark, root, "n_bytes", "n_tokens", "over_limit") == want
    assert any(over for _, _, over in want.values())


def test_token_ids(spark, root, texts):
    with open(os.path.join(FOLDER, byte_pairs.RANK_FILE), "rb") as file:
        ranks = byte_pairs.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        want[i] = len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())
    assert rows(byte_pairs.encoded_documents, spark, root, "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_licence_phrases(spark, root, texts):
    want = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want[i] = len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))
    assert rows(licenses.licensed_documents, spark, root, "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_text_probability(spark, root, texts):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for i, t in texts.items()}
    held_out = {i: crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total = counts.total()
    found = rows(language_model.document_likelihood, spark, root, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert found.keys() == texts.keys()
    for i, own in tokens.items():
        assert found[i][:4] == (held_out[i], len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert math.isclose(found[i][4], base, rel_tol=1e-9) and found[i][5] < 0


@pytest.mark.parametrize("job, limit", [(quality.scored_documents, 0.3), (toxicity.toxic_documents, 0.5)])
def test_classified_documents(spark, root, texts, job, limit):
    found = rows(job, spark, root, "held_out", "score", "predicted")
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= limit)
