import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, Measures int, spans string"


@pytest.fixture
def make_docs(spark):
    """Documents from texts; two more columns have names that operators use themselves."""

    def make(texts, langs=None, sources=None):
        rows = [
            (i, t, langs[i] if langs else "en", sources[i] if sources else "a", len(t or ""), i, "x") for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def odd_docs(spark):
    """NULLs in every column, empty, blank and very long texts, and a repeated row."""
    rows = [
        (None, None, None, None, None, None, None),
        (1, "", "en", None, 0, 1, "x"),
        (2, " \n\t", None, "a", 3, 1, "x"),
        (3, "word " * 60_000, "en", "a", 300_000, 1, "x"),
        (4, "Ein kurzer Satz.", "de", "a", 16, 1, None),
        (4, "Ein kurzer Satz.", "de", "a", 16, 1, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)
