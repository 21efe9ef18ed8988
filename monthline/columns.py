"""Column names and schemas of the entry-record tables.

The names are those of the delivered sheets (Spanish, as in the source).
"""

from pyspark.sql import types as T

# The 16 delivered columns, in their delivered order.
ENTRY_COLUMNS = [
    "anio", "mes_cod", "mes", "via", "frontera", "pais", "region", "region_dos",
    "regiones_omt", "mceo", "agrupacion_residencia", "tipo_viajero", "viajero",
    "source_file", "source_row", "delivered_at",
]

# The ten categorical columns that are stripped and unified.
CATEGORICAL = [
    "mes", "via", "frontera", "pais", "region", "region_dos", "regiones_omt",
    "mceo", "agrupacion_residencia", "tipo_viajero",
]

# Clean and dated tables put the month-start date in front.
DATED_COLUMNS = ["fecha"] + ENTRY_COLUMNS

# Declared key of a fact row, and the extended key that is meant to be unique.
DECLARED_KEY = ["fecha", "via", "frontera", "pais", "tipo_viajero"]
EXTENDED_KEY = DECLARED_KEY + ["agrupacion_residencia"]

# Traveller types that count as visitors.
VISITOR_TYPES = ["Turista", "Excursionista"]

# Misplaced or placeholder categories in geographic columns: (column, value).
SENTINELS = [("pais", "Cruceristas"), ("region_dos", "Cruceristas"), ("region", "0")]

# Where a source market lies, from near to far.
AREA_COLUMNS = ["region", "region_dos", "regiones_omt", "mceo"]

# Home market and cruise sentinel, left out of market rankings.
HOME_MARKET = "Valdoria"
CRUISE_SENTINEL = "Cruceristas"

ENTRY_SCHEMA = T.StructType([
    T.StructField("anio", T.IntegerType()),
    T.StructField("mes_cod", T.IntegerType()),
    T.StructField("mes", T.StringType()),
    T.StructField("via", T.StringType()),
    T.StructField("frontera", T.StringType()),
    T.StructField("pais", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("region_dos", T.StringType()),
    T.StructField("regiones_omt", T.StringType()),
    T.StructField("mceo", T.StringType()),
    T.StructField("agrupacion_residencia", T.StringType()),
    T.StructField("tipo_viajero", T.StringType()),
    T.StructField("viajero", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.IntegerType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

# Clean rows carry the month-start date and the measure as a number.
CLEAN_SCHEMA = T.StructType([T.StructField("fecha", T.DateType())] + [
    T.StructField(f.name, T.DoubleType() if f.name == "viajero" else f.dataType) for f in ENTRY_SCHEMA.fields])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("period_from", T.DateType()),
    T.StructField("period_to", T.DateType()),
    T.StructField("declared_rows", T.LongType()),
])

SPECS_SCHEMA = T.StructType([
    T.StructField("series_name", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("dim_value", T.StringType()),
    T.StructField("visitor_only", T.BooleanType()),
])

# Panel columns used by the catalog series.
SERIES_KEY = "series_name"
PERIOD = "period"
VALUE = "value"

# Order of the five stacked transforms.
TRANSFORMS = ["level", "log", "dlog", "d12log", "dd12log"]
