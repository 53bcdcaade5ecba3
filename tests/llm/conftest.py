import pytest
from pyspark.sql import functions as F

# Texts made up for the tests: nulls, blanks, repeats and a very long one.
ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "Same text here"), (5, "same TEXT here"), (6, "ÉTÉ one"), (7, "été one"),
       (8, "word " * 30000), (9, "x"), (9, "x"), (None, "x"), (10, "漢字 and 😀\x00\x1c\x85 mixed  spaces")]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd rows, with extra columns named like those the operators use inside."""
    rows = [(i, t, "en", "src", -1, 7, "r", "h") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long, recipe string, hash string")


@pytest.fixture(scope="module")
def no_documents(odd_documents):
    return odd_documents.where(F.lit(False))
