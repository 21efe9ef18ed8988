"""Building calendar-complete monthly series (panels) from clean fact rows.

A panel is a long table `(keys..., period, value)` with one row per series and
month. Facts are summed by month first (partial sums on the map side, one
shuffle), and only then laid over the calendar, so everything after the first
shuffle is panel-sized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.columns import CRUISE_SENTINEL, HOME_MARKET, VISITOR_TYPES
from monthline.functions.dates import month_range
from monthline.operators.lookup import stored
from monthline.sources.tables import first_row


def is_visitor(col: str = "tipo_viajero", types=VISITOR_TYPES):
    return F.col(col).isin(list(types))


def visitor_rows(clean: DataFrame, types=VISITOR_TYPES) -> DataFrame:
    """Rows whose traveller type is one of `types` (exact match)."""
    return clean.where(is_visitor("tipo_viajero", types))


def calendar_bounds(df: DataFrame, period: str = "fecha"):
    """Smallest and largest non-null month of `df`, as Python dates (may be None)."""
    row = first_row(df.agg(F.min(period).alias("lo"), F.max(period).alias("hi")))
    return row["lo"], row["hi"]


def month_calendar(spark, lo, hi, period: str = "period") -> DataFrame:
    """One row per month from lo to hi inclusive."""
    return spark.range(1).select(F.explode(month_range(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).alias(period))


def monthly_sums(df: DataFrame, keys, period: str = "fecha", measure: str = "viajero") -> DataFrame:
    """(keys..., period, value): the measure summed by key and month; nulls add nothing."""
    return df.groupBy(*keys, F.col(period).alias("period")).agg(
        F.coalesce(F.sum(measure), F.lit(0.0)).alias("value")
    )


def fill_calendar(sums: DataFrame, keys, lo, hi, key_frame: DataFrame | None = None) -> DataFrame:
    """Give every key every month from lo to hi, with 0 where it has no sum.

    The sums of one key (at most one per calendar month) are gathered into a
    month -> value map and the calendar is laid over it, so no second pass over
    the facts and no join against a key x month grid is needed. Keys come from
    `key_frame` when given (a key with no rows still gets a zero series), else
    from the sums themselves. Key values must not be null.
    """
    keys = list(keys)
    per_key = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "value"))).alias("__months"))
    if key_frame is not None:
        per_key = key_frame.select(*keys).distinct().join(per_key, keys, "left")
    grid = per_key.select(*keys, "__months",
                          F.explode(month_range(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).alias("period"))
    value = F.coalesce(F.try_element_at(F.col("__months"), F.col("period")), F.lit(0.0))
    return grid.select(*keys, "period", value.alias("value"))


def value_arrays(panel: DataFrame, keys) -> DataFrame:
    """One row (keys..., start, values) per gap-free series: its first month and its values in time order.

    An array is as long as the calendar, however many rows the series were summed from.
    """
    points = F.sort_array(F.collect_list(F.struct("period", "value")))
    return panel.groupBy(*keys).agg(F.min("period").alias("start"), points["value"].alias("values"))


def dimension_series(clean: DataFrame, columns, lo, hi, types=VISITOR_TYPES) -> DataFrame:
    """Gap-free monthly visitor series for every value (or value tuple) of `columns`.

    A series exists for each combination with at least one visitor row with a
    date and no null in `columns`.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    rows = visitor_rows(clean, types).where(F.col("fecha").isNotNull())
    for c in cols:
        rows = rows.where(F.col(c).isNotNull())
    return fill_calendar(monthly_sums(rows, cols), cols, lo, hi)


def catalog_series(clean: DataFrame, specs: DataFrame, lo, hi, types=VISITOR_TYPES) -> DataFrame:
    """Named, overlapping series from a catalog of (series_name, dimension, dim_value, visitor_only).

    Facts are matched to every spec they belong to through one equi-join on
    (dimension, value), then summed by series and month. A spec without a dimension takes all rows, whatever
    its value; one with a dimension but no value takes none. A spec matching nothing gives zeros.
    """
    dims = [
        r[0]
        for r in specs.select("dimension").where(F.col("dimension").isNotNull())
        .distinct().collect()
    ]
    unknown = [d for d in dims if d not in clean.columns]
    if unknown:
        raise ValueError(f"catalog names unknown columns: {unknown}")

    facts = clean.select("fecha", "viajero", is_visitor("tipo_viajero", types).alias("is_visitor"),
                         F.explode(dimension_values(dims)).alias("d"))
    return series_of_categories(facts.select("fecha", "viajero", "is_visitor", "d.*"), specs, lo, hi)


def dimension_values(dims) -> Column:
    """Array of a row's (dimension, dim_value) in each of `dims`, and (null, null) for the total."""
    pairs = [(F.lit(d), F.col(d)) for d in sorted(dims)] + [(F.lit(None), F.lit(None))]
    return F.array(*[F.struct(d.cast("string").alias("dimension"), v.cast("string").alias("dim_value")) for d, v in pairs])


def series_of_categories(facts: DataFrame, specs: DataFrame, lo, hi) -> DataFrame:
    """Catalog series from (fecha, viajero, is_visitor, dimension, dim_value).

    Facts are summed by month and category before they meet the catalog, so no category,
    the total included, brings more than its months to the join.
    """
    sums = facts.where(F.col("fecha").isNotNull()).groupBy("fecha", "is_visitor", "dimension", "dim_value").agg(
        F.sum("viajero").alias("viajero"))
    spec = specs.select(
        "series_name", F.col("dimension").alias("s_dimension"),
        F.when(F.col("dimension").isNotNull(), F.col("dim_value")).alias("s_value"), "visitor_only",
    )
    matched = sums.join(
        spec,
        sums["dimension"].eqNullSafe(spec["s_dimension"])
        & sums["dim_value"].eqNullSafe(spec["s_value"])
        & (spec["s_dimension"].isNull() | spec["s_value"].isNotNull()),
    ).where(~F.coalesce(F.col("visitor_only"), F.lit(False)) | F.col("is_visitor"))
    return fill_calendar(monthly_sums(matched, ["series_name"]), ["series_name"], lo, hi,
                         key_frame=specs.select("series_name"))


def category_totals(clean: DataFrame, column: str, types=VISITOR_TYPES) -> DataFrame:
    """(category, total) over visitor rows; the null category is kept as a group."""
    return visitor_rows(clean, types).groupBy(F.col(column).alias("category")).agg(
        F.coalesce(F.sum("viajero"), F.lit(0.0)).alias("total")
    )


def category_shares(clean: DataFrame, column: str = "via", types=VISITOR_TYPES) -> DataFrame:
    """Every non-null category's visitor total, its percentage of all visitors, and its rank.

    The grand total includes rows whose category is null. The ranking runs over
    the aggregated categories only (one row per distinct value).
    """
    totals = category_totals(clean, column, types)
    whole = Window.partitionBy()
    ranked = totals.withColumn("grand", F.sum("total").over(whole)).where(
        F.col("category").isNotNull()
    )
    order = Window.orderBy(F.desc("total"), F.asc("category"))
    return ranked.select(
        "category", "total",
        F.try_divide(F.col("total") * 100.0, F.col("grand")).alias("share_pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def top_categories(clean: DataFrame, column: str = "pais", k: int = 10,
                   exclude=(HOME_MARKET, CRUISE_SENTINEL), types=VISITOR_TYPES) -> DataFrame:
    """The k categories with the largest visitor totals, ranked 1..k, ties by name."""
    rows = visitor_rows(clean, types).where(F.col(column).isNotNull())
    if exclude:
        rows = rows.where(~F.col(column).isin(list(exclude)))
    totals = rows.groupBy(F.col(column).alias("category")).agg(
        F.coalesce(F.sum("viajero"), F.lit(0.0)).alias("total")
    )
    top = totals.orderBy(F.desc("total"), F.asc("category")).limit(k)
    order = Window.orderBy(F.desc("total"), F.asc("category"))
    return top.select("category", "total", F.row_number().over(order).cast("int").alias("rank"))


def top_series(clean: DataFrame, lo, hi, column: str = "pais", k: int = 3,
               exclude=(HOME_MARKET, CRUISE_SENTINEL), types=VISITOR_TYPES) -> DataFrame:
    """Gap-free monthly visitor series of the top k categories of `column`."""
    chosen = stored(top_categories(clean, column, k, exclude, types)).select(F.col("category").alias(column), "rank")
    rows = visitor_rows(clean, types).where(F.col("fecha").isNotNull())
    picked = rows.join(chosen, column, "left_semi")
    sums = monthly_sums(picked, [column])
    panel = fill_calendar(sums, [column], lo, hi, key_frame=chosen.select(column))
    return panel.join(chosen, column).select(column, "rank", "period", "value")
