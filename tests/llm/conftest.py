import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Ünï cödé ẞ ﬁ 漢字 😀", "don't  stop\t\n now ", "x" * 5000, "<|endoftext|> end",
    "one two three four five six seven eight nine ten " * 40, "same text here", "same text here",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null, empty and long texts, repeated rows, null ids and sources, and
    extra columns named like results."""
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, 0, 7, "x") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[9], (None, "no id", "de", "s1", 5, 7, "x"), (2**60 + 1, "large id", "de", "s1", 8, 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long, shard string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
