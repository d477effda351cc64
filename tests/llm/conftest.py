import pytest

from bookpulse.llm.common import RunFolder


@pytest.fixture
def run(spark):
    return RunFolder(spark, "test")


#: Texts made up for the tests: null, empty, blank, repeated, very long and without letters.
ODD_TEXTS = [
    None, "", "   \t\n", "Same text here", "same TEXT here", "same text here", "42 !! 17", "É é É",
    "long " * 60_000, "x" * 100_000, "<|endoftext|> a", "日本語の文章です", "one two", "one  two",
]


@pytest.fixture
def odd_docs(spark):
    """Odd texts with a repeated row, a null id and columns whose names the operators use too."""
    rows = [(i, t, "en" if i % 2 else None, None, "mine") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], (None, "Same text here", "en", "s", "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string").withColumn(
        "piece", rows_column()
    )


def rows_column():
    from pyspark.sql import functions as F

    return F.lit("extra")
