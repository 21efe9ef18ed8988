import pytest
from pyspark.sql import functions as F

from monthline.functions import key_of, month_start, parse_measure, strip_text, text_key


def test_strip_matches_python_strip_on_every_code_point(spark):
    chars = [chr(i) for i in range(0, 0x3100) if not 0xD800 <= i < 0xE000]
    rows = [(c + "a" + c + "b" + c,) for c in chars]
    df = spark.createDataFrame(rows, "s string")
    out = df.select("s", strip_text("s").alias("t")).collect()
    assert all(r.s.strip() == r.t for r in out)


def test_strip_keeps_inner_text_and_case(spark):
    df = spark.createDataFrame([("\t Isla  Del Sol ",), (None,)], "s string")
    out = [r[0] for r in df.select(strip_text("s")).collect()]
    assert out == ["Isla  Del Sol", None]


@pytest.mark.parametrize("raw,key", [
    ("Côte", "cote"), ("Straße", "strae"), ("ﬁn", "fin"), ("№1", "No1"),
    ("中国", ""), ("ISLA DEL SOL", "isla del sol"), ("Isla Peñasco", "isla penasco"),
])
def test_text_key_examples(raw, key):
    assert key_of(raw) == key


def test_text_key_udf_matches_python(spark):
    values = ["Côte", "Straße", "中国", None, "República De X"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r[0] for r in df.select(text_key(F.col("s"))).collect()]
    assert out == [key_of(v) for v in values]


@pytest.mark.parametrize("raw,parsed", [
    (" 2.5 ", 2.5), ("-62", -62.0), ("12", 12.0), ("x", None), ("12d", None), ("NaN", None),
    ("n/d", None), ("1,012", None), ("", None), (None, None), ("1.", None), (".5", None),
])
def test_parse_measure(spark, raw, parsed):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(parse_measure("s")).collect()[0][0] == parsed


def test_month_start_rejects_bad_months(spark):
    df = spark.createDataFrame([(2020, 1), (2020, 12), (2020, 0), (2020, 13), (2020, None)],
                               "y int, m int")
    out = [r[0] for r in df.select(month_start("y", "m")).collect()]
    assert [str(x) if x else None for x in out] == ["2020-01-01", "2020-12-01", None, None, None]
