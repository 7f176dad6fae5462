import pytest

LONG = "word " * 30_000 + "x" * 50_000

#: Invented rows: nulls, empty and long texts, repeated rows, equal texts in other cases.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog again today", "a"),
    (2, "the quick brown FOX jumps over the lazy dog again today", None),
    (2, "the quick brown FOX jumps over the lazy dog again today", None),
    (3, None, "b"),
    (4, "", "b"),
    (5, " \n\t", None),
    (None, "no id here, only some words", "c"),
    (6, LONG, "c"),
    (7, "Été Straße Ñandú 東京 😀 done", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with columns that bear the names of the operators' own."""
    schema = "doc_id long, text string, source string, digest string, ids string, n int, row_id int, n_tokens int"
    return spark.createDataFrame([(*row, "mine", "mine", 5, 6, 7) for row in ODD_ROWS], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
