import pytest

LONG = "word " * 40_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, blank, repeated and very long texts, repeated ids, and columns named like results."""
    rows = [
        (1, "The cat sat on the mat and looked at the dog", "en", "a", 1),
        (1, "The cat sat on the mat and looked at the dog", "en", "a", 1),
        (2, None, "en", None, 2),
        (3, "", None, "a", 3),
        (4, " \n\t ", "de", "b", 4),
        (None, "The cat sat on the mat and looked at the dog", None, None, None),
        (5, LONG, "en", "b", 5),
        (5, "Der Hund schläft unter dem Tisch und träumt", "de", "b", 6),
        (6, "Der Hund schläft unter dem Tisch und träumt", "de", "b", 7),
        (7, "12345 !!!", "de", "b", 8),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
