import datetime as dt

from pyspark.sql import functions as F

from monthline.operators import quality
from monthline.operators.lookup import repeated_numbers, split_repeated
from monthline.plans.cleaning import COPY_KEY, duplicate_counts_of

from helpers import by_key, entry_frame, entry_row


def test_duplicate_counts_surplus_affected_repeated(spark):
    df = spark.createDataFrame([(k,) for k in "aaabbc"], "k string")
    out = by_key(quality.duplicate_counts(df, {"k": ["k"]}).collect(), "key_set")
    r = out[("k",)]
    assert (r.surplus_rows, r.affected_rows, r.repeated_keys) == (3, 5, 2)


def test_duplicate_counts_several_key_sets_and_null_keys(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3)]
    df = spark.createDataFrame(rows, "k string, j int")
    out = by_key(quality.duplicate_counts(df, {"both": ["k", "j"], "k": ["k"]}).collect(), "key_set")
    assert (out[("both",)].surplus_rows, out[("both",)].affected_rows) == (2, 4)
    assert (out[("k",)].surplus_rows, out[("k",)].affected_rows, out[("k",)].repeated_keys) == (3, 5, 2)


def test_duplicate_impact_years_and_travellers(spark):
    rows = [("x", 2019, 1.0), ("x", 2020, 2.0), ("y", 2021, 5.0), ("z", None, None), ("z", 2018, 4.0)]
    df = spark.createDataFrame(rows, "k string, anio int, viajero double")
    r = quality.duplicate_impact(df, ["k"]).collect()[0]
    assert (r.affected_rows, r.repeated_keys, r.travellers) == (4, 2, 7.0)
    assert r.years == [2018, 2019, 2020]


def test_duplicate_impact_without_repeats(spark):
    df = spark.createDataFrame([("x", 2019, 1.0)], "k string, anio int, viajero double")
    r = quality.duplicate_impact(df, ["k"]).collect()[0]
    assert (r.affected_rows, r.repeated_keys, r.travellers, r.years) == (0, 0, 0.0, [])


def test_missing_periods(spark):
    rows = [("p", dt.date(2020, m, 1)) for m in (1, 2, 5)] + [("q", dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "frontera string, fecha date")
    out = sorted((r.frontera, r.missing_month) for r in quality.missing_periods(df, "frontera").collect())
    assert out == [("p", dt.date(2020, 3, 1)), ("p", dt.date(2020, 4, 1))]


def test_rules_count_nulls_as_breaks(spark):
    rows = [entry_row(), entry_row(mes_cod=None, source_row=3), entry_row(viajero="-1", source_row=4),
            entry_row(viajero=None, source_row=5), entry_row(pais="  ", source_row=6)]
    out = by_key(quality.rule_violations(entry_frame(spark, rows), quality.entry_rules()).collect(), "rule")
    got = {k[0]: (v.n_failed, v.passed) for k, v in out.items()}
    assert got == {"month_code_valid": (1, False), "measure_numeric": (1, False),
                   "measure_not_negative": (2, False), "keys_present": (1, False)}


def test_null_profile_counts_only_nulls(spark):
    rows = [entry_row(pais=None), entry_row(pais=" ", viajero="NaN", source_row=3)]
    out = by_key(quality.null_profile(entry_frame(spark, rows)).collect(), "column_name")
    assert out[("pais",)].n_null == 1 and out[("pais",)].share_null == 0.5
    assert out[("viajero",)].n_null == 0
    assert out[("total",)].n_null == 1 and out[("total",)].share_null == 1 / 32


def test_manifest_check_statuses(spark):
    rows = [entry_row(source_file="a", source_row=i) for i in range(3)] + \
           [entry_row(source_file="b", source_row=1, anio=2019)] + \
           [entry_row(source_file="u", source_row=1)]
    manifest = spark.createDataFrame([
        ("a", dt.datetime(2020, 3, 1), dt.date(2020, 1, 1), dt.date(2020, 1, 1), 3),
        ("b", dt.datetime(2020, 3, 1), dt.date(2020, 1, 1), dt.date(2020, 12, 1), 5),
        ("c", dt.datetime(2020, 3, 1), dt.date(2020, 1, 1), dt.date(2020, 12, 1), None),
    ], "source_file string, delivered_at timestamp_ntz, period_from date, period_to date, declared_rows long")
    out = by_key(quality.manifest_check(entry_frame(spark, rows), manifest).collect(), "source_file")
    assert out[("a",)].status == "match" and out[("a",)].outside_period == 0
    assert out[("b",)].status == "mismatch" and out[("b",)].outside_period == 1
    assert out[("c",)].status == "missing" and out[("c",)].received_rows == 0
    assert out[("u",)].status == "unannounced" and out[("u",)].outside_period is None


def test_late_delivery_lateness_is_floored_days(spark):
    rows = [entry_row(delivered_at=dt.datetime(2020, 2, 11, 23, 0)),
            entry_row(delivered_at=dt.datetime(2020, 1, 31, 22, 0), source_row=3)]
    r = quality.late_delivery_profile(entry_frame(spark, rows), 5).collect()[0]
    assert (r.min_lateness_days, r.max_lateness_days, r.n_late, r.n_files) == (-1, 10, 1, 1)


def test_keys_of_single_rows_are_not_grouped(spark):
    df = spark.createDataFrame([(str(i), None) for i in range(50)] + [("x", 1), ("x", 1), (None, 2), (None, 2)], "k string, v int")
    single, again = split_repeated(df, ["k", "v"])
    assert (single.count(), again.count()) == (50, 4)


def test_single_keys_are_not_counted_before_the_shuffle(spark):
    found = repeated_numbers(spark.createDataFrame([(i % 40,) for i in range(50)], "n long"))
    assert sorted(r.n for r in found.collect()) == list(range(10))
    above, below = found._jdf.queryExecution().executedPlan().toString().rsplit("Exchange hashpartitioning", 1)
    assert "HashAggregate" in above and "HashAggregate" not in below


def test_copies_are_searched_only_near_a_repeated_row_number(spark, monkeypatch):
    searched = {}

    def spy(df, key):
        searched[tuple(key)] = df.count()
        return split_repeated(df, key)

    monkeypatch.setattr(quality, "split_repeated", spy)
    raw = entry_frame(spark, [entry_row(source_row=i) for i in range(2, 162)] + [entry_row(source_row=50)])
    none = spark.createDataFrame([], "column_name string, variant string, canonical string")
    out = by_key(duplicate_counts_of(raw, none).collect(), "key_set")
    r = out[("whole_row",)]
    assert (r.surplus_rows, r.affected_rows, r.repeated_keys) == (1, 2, 1)
    assert out[("declared",)].affected_rows == 161
    assert searched[tuple(COPY_KEY)] == 17


def test_rows_are_not_shuffled_to_find_repeated_keys_however_many_there_are(spark):
    keys = spark.range(3000).select((F.col("id") % 2000).alias("k"), F.col("id").cast("string").alias("text"))
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        single, again = split_repeated(keys, ["k"])
        assert {r.k for r in again.collect()} >= set(range(1000)) and again.count() < 2020
        assert single.count() + again.count() == 3000
        for part in (single, again):
            assert "Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
