import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("n", T.LongType()),
])


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text[, lang]) with extra columns whose names operators use inside."""
    def make(rows):
        return spark.createDataFrame([(*r, None)[:3] + ("x", 7) for r in rows], DOCUMENTS)
    return make


# Made-up texts: null, empty, blank, one word, repeats, odd white space and a long run of one letter.
ODD_TEXTS = [None, "", "   ", "word", "word", "a \n\n  b\tc", "It's 3 o'clock, isn't it?", "nbsp  and　wide ", "a" * 3000,
             "<|startoftext|> <|STARTOFTEXT|>", "l'été 12345 ½ 日本語", "one two three four five six seven " * 300]


@pytest.fixture
def odd_rows():
    return [(i, t) for i, t in enumerate(ODD_TEXTS)]
