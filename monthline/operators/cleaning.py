"""Cleaning of delivered fact rows: strip, unify spellings, parse, date.

Spelling variants of a category (case, accents, stray white space) are grouped
by a comparison key. Within a group the spelling carried by the most rows is
canonical and every other spelling is replaced by it. The key is computed once
per distinct spelling, never per fact row, and the variant map that comes out is
a small lookup joined back to the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.columns import CATEGORICAL
from monthline.functions.dates import month_start
from monthline.functions.measure import parse_measure
from monthline.functions.text import strip_text, text_key
from monthline.operators.lookup import split_by_numbers, stored

# Row numbers in a run that is searched for copies together.
RUN = 16


def strip_categoricals(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Strip Unicode white space at both ends of every categorical column."""
    return df.withColumns({c: strip_text(c) for c in cols})


def prepare_records(raw: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Dated, stripped and parsed rows, before spellings are unified.

    Column order: fecha, the delivered columns, with viajero as a double.
    """
    out = []
    for c in raw.columns:
        if c in cols:
            out.append(strip_text(c).alias(c))
        elif c == "viajero":
            out.append(parse_measure("viajero").alias("viajero"))
        else:
            out.append(F.col(c))
    return raw.select(month_start("anio", "mes_cod").alias("fecha"), *out)


def split_copies(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered rows without a copy, and those that may have one.

    Copies have equal source files and row numbers. Runs of neighbouring row numbers are
    counted, and the numbers in each are marked as bits: a run with more rows than bits holds a
    copy. Rows of a file mostly lie together, so little more than a count a run is kept in
    memory or shuffled. Runs are told apart by a hash; runs taken for one another only add rows
    to the second table.
    """
    row = F.coalesce("source_row", F.lit(0))
    runs = raw.withColumn("__run", F.xxhash64("source_file", F.floor(row / RUN)))
    bit = F.call_function("shiftleft", F.lit(1), F.pmod(row, F.lit(RUN)))
    doubtful = runs.groupBy("__run").agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("bits")).where(
        F.col("n") > F.bit_count("bits")).select("__run")
    return tuple(part.select(*raw.columns) for part in split_by_numbers(runs, "__run", doubtful))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """`raw.distinct()` for delivered rows, of which few are repeated: only those that may be are compared whole."""
    single, doubtful = split_copies(raw)
    return single.unionByName(stored(doubtful.distinct()))


def count_distinct_rows(raw: DataFrame) -> int:
    """Number of delivered rows with copies counted once."""
    single, doubtful = split_copies(raw.select("source_file", "source_row"))
    return single.count() + doubtful.distinct().count()


def spelling_counts(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """(column_name, spelling, n_rows) for every non-null value of each column.

    One pass over the rows; the counts are combined on the map side before the
    shuffle, so a hot spelling costs one row per task.
    """
    stacked = df.select(*cols).unpivot([], list(cols), "column_name", "spelling")
    return (
        stacked.where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def file_spellings(rows: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """(source_file, column_name, spelling, n_rows), nulls included.

    Counts of files add up, so those of new files join the ones that were kept. A column
    n_rows says how often a row counts.
    """
    weight = F.col("n_rows") if "n_rows" in rows.columns else F.lit(1)
    stacked = rows.select("source_file", weight.alias("n_rows"), *cols).unpivot(["source_file", "n_rows"], list(cols), "column_name", "spelling")
    return stacked.groupBy("source_file", "column_name", "spelling").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def distinct_file_spellings(raw: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """`file_spellings` of delivered rows, stripped, with copies of a row counted once.

    Rows of one source file and row number are copies. Only rows that may have one are shuffled.
    """
    pair = ["source_file", "source_row"]
    single, doubtful = split_copies(raw.select(*pair, *cols))
    rows = single.unionByName(doubtful.dropDuplicates(pair))
    return file_spellings(strip_categoricals(rows, cols), cols)


def total_spellings(counts: DataFrame) -> DataFrame:
    """(column_name, spelling, n_rows) over all files, without nulls."""
    return counts.where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(F.sum("n_rows").alias("n_rows"))


def keyed_spellings(counts: DataFrame) -> DataFrame:
    """Spelling counts with their comparison key (one UDF call per distinct spelling)."""
    return counts.withColumn("text_key", text_key(F.col("spelling")))


def variant_map(counts: DataFrame) -> DataFrame:
    """(column_name, variant, canonical, n_rows) for every non-canonical spelling.

    Spellings of one column with equal, non-empty keys form a group. The canonical
    spelling has the most rows; ties go to the smallest by code point. Spellings
    whose key is empty (labels with no ASCII letters at all) never merge.
    """
    keyed = keyed_spellings(counts).where(F.col("text_key") != F.lit(""))
    group = Window.partitionBy("column_name", "text_key")
    ranked = keyed.withColumn(
        "canonical",
        F.min(F.struct(-F.col("n_rows"), F.col("spelling"))).over(group)["spelling"],
    )
    return ranked.where(F.col("spelling") != F.col("canonical")).select(
        "column_name", F.col("spelling").alias("variant"), "canonical", "n_rows"
    )


def unify_variants(df: DataFrame, variants: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Replace each variant spelling by its canonical one; row count unchanged."""
    lookup = variants.select("column_name", "variant", "canonical")
    order = df.columns
    for c in cols:
        v, k = f"__variant_{c}", f"__canonical_{c}"
        side = lookup.where(F.col("column_name") == F.lit(c)).select(
            F.col("variant").alias(v), F.col("canonical").alias(k)
        )
        df = (
            df.join(side, df[c] == side[v], "left")
            .withColumn(c, F.coalesce(F.col(k), F.col(c)))
            .drop(v, k)
        )
    return df.select(*order)


@dataclass
class CleanRecords:
    """Clean fact rows and the variant map used to unify them."""

    rows: DataFrame
    variants: DataFrame


def clean_records(raw: DataFrame) -> CleanRecords:
    """One row per distinct delivered row, dated, stripped, unified and parsed.

    Nothing else is dropped. The variant map is computed over the distinct rows
    and stored before it is joined back.
    """
    prepared = prepare_records(raw.distinct())
    variants = stored(variant_map(spelling_counts(prepared)))
    return CleanRecords(unify_variants(prepared, variants), variants)


def spelling_keys(raw: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """(column_name, spelling, text_key, n_rows) over every row, stripped, nulls ignored."""
    stripped = strip_categoricals(raw.select(*cols), cols)
    return keyed_spellings(spelling_counts(stripped, cols)).select(
        "column_name", "spelling", "text_key", "n_rows"
    )


def stripped_spellings(raw: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """(column_name, raw, stripped, n_rows, changed) for every distinct raw value."""
    stacked = raw.select(*cols).unpivot([], list(cols), "column_name", "raw")
    counts = (
        stacked.where(F.col("raw").isNotNull())
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    stripped = strip_text("raw")
    return counts.select(
        "column_name", "raw", stripped.alias("stripped"), "n_rows",
        (stripped != F.col("raw")).alias("changed"),
    )


def cardinality_report(counts: DataFrame, variants: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Distinct spellings per column before and after unifying, and rows changed.

    `counts` are spelling counts over the distinct, stripped rows; `variants` the
    map built from them. Every listed column gets a row, even an all-null one.
    """
    spark = counts.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    before = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_before"))
    fixed = variants.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("variants_fixed"), F.sum("n_rows").alias("rows_changed")
    )
    joined = names.join(before, "column_name", "left").join(fixed, "column_name", "left")
    b = F.coalesce(F.col("distinct_before"), F.lit(0)).cast("long")
    v = F.coalesce(F.col("variants_fixed"), F.lit(0)).cast("long")
    return joined.select(
        "column_name",
        b.alias("distinct_before"),
        (b - v).alias("distinct_after"),
        v.alias("variants_fixed"),
        F.coalesce(F.col("rows_changed"), F.lit(0)).cast("long").alias("rows_changed"),
    )
