SELECT CASE WHEN mes_cod BETWEEN 1 AND 12 THEN make_date(anio, mes_cod, 1) END AS fecha, *
FROM entry_records
