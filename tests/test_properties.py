"""Properties of the cleaning and series operators on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthline.operators.cleaning import clean_records
from monthline.operators.series import dimension_series

from helpers import entry_frame, entry_row

SPELLINGS = ["Norte", "norte", " Norte", "NORTE\t", "Nórte", "Sur", "sur", "中国", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(SPELLINGS), st.integers(1, 12),
              st.one_of(st.integers(0, 500).map(str), st.sampled_from(["n/d", "1,0", " 7 "])),
              st.booleans()),
    min_size=1, max_size=25)


def _frame(spark, items):
    rows = []
    for i, (post, month, value, copy) in enumerate(items):
        r = entry_row(frontera=post or "X", pais=post, mes_cod=month, viajero=value, source_row=i)
        rows.append(r)
        if copy:
            rows.append(r)
    return entry_frame(spark, rows), len(items)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_cleaning_keeps_distinct_rows_and_totals(spark, items):
    raw, distinct = _frame(spark, items)
    clean = clean_records(raw).rows
    assert clean.count() == distinct
    total = clean.agg(F.sum("viajero")).collect()[0][0] or 0.0
    expected = sum(float(v.strip()) for (_, _, v, _) in items if v.strip().isdigit())
    assert abs(total - expected) < 1e-9
    keys = {r.pais for r in clean.collect() if r.pais is not None}
    # unified spellings: one spelling per comparison key (CJK labels keep their own)
    folded = {k.strip().lower().replace("ó", "o") for k in keys if k != "中国"}
    assert len(folded) == len([k for k in keys if k != "中国"])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.integers(1, 6))
def test_series_do_not_depend_on_partitioning(spark, items, parts):
    raw, _ = _frame(spark, items)
    clean = clean_records(raw).rows
    lo, hi = dt.date(2020, 1, 1), dt.date(2020, 12, 1)
    a = sorted(dimension_series(clean, "frontera", lo, hi).collect())
    b = sorted(dimension_series(clean.repartition(parts), "frontera", lo, hi).collect())
    assert a == b
    assert len(a) == 12 * len({r[0] for r in a})
