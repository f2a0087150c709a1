import pytest

SCHEMA = "doc_id bigint, text string, doc string, fp string, score string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from ``(doc_id, text)``, with columns named like some that operators use."""
    def make(rows):
        return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], SCHEMA).repartition(3)
    return make


# Made up for the tests: missing, empty, blank and long texts, repeated rows and ids, and odd white space.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a b c d e f " * 3000), (None, "no id here at all"),
       (None, None), (6, "same row"), (6, "same row"), (6, "other text"), (7, "é\x0b\x85ü  x\r\n\n y"), (8, "\x00\U0001f600")]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)


@pytest.fixture(scope="session")
def empty(documents):
    return documents([])
