from pyspark.sql import functions as F

from monthline.operators.cleaning import (
    cardinality_report, clean_records, count_distinct_rows, distinct_rows, prepare_records, spelling_counts,
    split_copies, variant_map,
)

from helpers import entry_frame, entry_row


def _pais_rows(spark, values):
    return entry_frame(spark, [entry_row(pais=v, source_row=i) for i, v in enumerate(values)])


def test_variants_unify_to_most_frequent(spark):
    raw = _pais_rows(spark, ["Isla del Sol"] * 3 + ["Isla Del Sol", "ISLA DEL SOL\t", None])
    cleaned = clean_records(raw)
    out = sorted((r.pais or "") for r in cleaned.rows.collect())
    assert out == [""] + ["Isla del Sol"] * 5


def test_tie_goes_to_smallest_code_point_and_empty_keys_never_merge(spark):
    raw = _pais_rows(spark, ["Peñón", "Peñón", "Penon", "Penon", "中国", "日本"])
    vm = variant_map(spelling_counts(prepare_records(raw.distinct())))
    got = {(r.variant, r.canonical, r.n_rows) for r in vm.where(F.col("column_name") == "pais").collect()}
    assert got == {("Peñón", "Penon", 2)}


def test_identical_rows_count_once_and_nothing_else_is_dropped(spark):
    rows = [entry_row(source_row=1), entry_row(source_row=1), entry_row(source_row=2, viajero="n/d"),
            entry_row(source_row=3, mes_cod=13)]
    cleaned = clean_records(entry_frame(spark, rows)).rows.collect()
    assert len(cleaned) == 3
    assert sorted(r.source_row for r in cleaned) == [1, 2, 3]
    bad_month = [r for r in cleaned if r.source_row == 3][0]
    assert bad_month.fecha is None
    assert [r for r in cleaned if r.source_row == 2][0].viajero is None


def test_cleaning_is_idempotent(spark):
    raw = _pais_rows(spark, ["Isla del Sol", "Isla del Sol", "isla del sol", " Otra", "otra"])
    once = clean_records(raw).rows
    twice = clean_records(once.drop("fecha").withColumn("viajero", F.col("viajero").cast("string"))).rows
    key = ["source_row", "pais"]
    assert sorted(once.select(*key).collect()) == sorted(twice.select(*key).collect())


def test_cardinality_report_counts(spark):
    raw = _pais_rows(spark, ["A b", "A b", "a B", "C"])
    counts = spelling_counts(prepare_records(raw.distinct()))
    rep = {r.column_name: r for r in cardinality_report(counts, variant_map(counts)).collect()}
    assert (rep["pais"].distinct_before, rep["pais"].distinct_after,
            rep["pais"].variants_fixed, rep["pais"].rows_changed) == (3, 2, 1, 1)
    assert len(rep) == 10


def test_distinct_rows_compares_whole_rows(spark):
    raw = entry_frame(spark, [
        entry_row(source_row=1), entry_row(source_row=1), entry_row(source_row=1, pais=None), entry_row(source_row=2),
        entry_row(source_row=None), entry_row(source_row=None), entry_row(source_row=None, viajero=None)])
    assert sorted(map(str, distinct_rows(raw).collect())) == sorted(map(str, raw.distinct().collect()))


def test_keys_are_computed_after_spellings_are_counted(spark):
    plan = variant_map(spelling_counts(_pais_rows(spark, ["Peru", "PERU"])))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.rindex("ArrowEvalPython") < plan.index("Aggregate ")


def test_only_rows_near_a_copy_are_compared_whole(spark):
    rows = [entry_row(source_file=f, source_row=i) for f in ("a", "b") for i in range(1, 201)]
    raw = entry_frame(spark, [*rows, rows[4], rows[4], entry_row(source_row=None), entry_row(source_row=None)])
    single, doubtful = split_copies(raw)
    assert single.count() + doubtful.count() == 404 and doubtful.count() <= 2 + 2 * 16 + 2
    assert count_distinct_rows(raw) == distinct_rows(raw).count() == raw.distinct().count() == 401
