"""Small builders for test tables."""

import datetime as dt

from monthline.columns import ENTRY_COLUMNS, ENTRY_SCHEMA


def entry_row(anio=2020, mes_cod=1, via="Aérea", frontera="01 Norte", pais="Pais A",
              tipo="Turista", viajero="10", source_file="f1.xlsx", source_row=2,
              delivered_at=dt.datetime(2020, 3, 1, 9, 0), mes="Ene", region="REGION",
              region_dos="Area", regiones_omt="SUB", mceo="01 M", agrup="Grupo"):
    values = {
        "anio": anio, "mes_cod": mes_cod, "mes": mes, "via": via, "frontera": frontera,
        "pais": pais, "region": region, "region_dos": region_dos, "regiones_omt": regiones_omt,
        "mceo": mceo, "agrupacion_residencia": agrup, "tipo_viajero": tipo, "viajero": viajero,
        "source_file": source_file, "source_row": source_row, "delivered_at": delivered_at,
    }
    return tuple(values[c] for c in ENTRY_COLUMNS)


def entry_frame(spark, rows):
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def panel_frame(spark, series):
    """series: {name: [values]} starting January 2000, monthly."""
    rows = []
    for name, values in series.items():
        for i, v in enumerate(values):
            y, m = 2000 + i // 12, i % 12 + 1
            rows.append((name, dt.date(y, m, 1), None if v is None else float(v)))
    return spark.createDataFrame(rows, "series_name string, period date, value double")


def by_key(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}
