import pytest

#: Made-up texts with the oddities that operators must survive.
ODD_TEXTS = [
    None, "", "   \n", "...", "a", "The cat sat on the mat.", "the  cat sat\non the mat.",
    "x" * 30_000, "word " * 20_000, "😀 é ñ ß 日本語 \x00 nul", "12 34 56", "The cat sat on the mat.",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with NULL and repeated ids, a repeated row, and columns named like results."""
    rows = [(i, t, "en", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None), (None, None, None, None), (5, "second text of 5", "en", 1), rows[6]]
    names = "doc_id long, text string, lang string, score long, digest long, part long, fingerprint long"
    return spark.createDataFrame([(*r, None, 1, 2) for r in rows], names)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
