-- uses: clean
WITH allrows AS (
  -- every delivered row with the cleaning of clean_rows, identical rows kept
  SELECT c.* FROM entry_records e
  JOIN (SELECT DISTINCT source_file, source_row, fecha, anio, mes_cod, mes, via, frontera, pais, region,
               region_dos, regiones_omt, mceo, agrupacion_residencia, tipo_viajero, viajero, delivered_at
        FROM clean) c
    ON c.source_file = e.source_file AND c.source_row = e.source_row
),
w AS (SELECT count(*) AS n FROM allrows
      GROUP BY fecha, anio, mes_cod, mes, via, frontera, pais, region, region_dos, regiones_omt, mceo,
               agrupacion_residencia, tipo_viajero, viajero, source_file, source_row, delivered_at),
d AS (SELECT count(*) AS n FROM allrows GROUP BY fecha, via, frontera, pais, tipo_viajero),
x AS (SELECT count(*) AS n FROM allrows GROUP BY fecha, via, frontera, pais, tipo_viajero, agrupacion_residencia)
SELECT 'whole_row' AS key_set, sum(n - 1) AS surplus_rows, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS affected_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_keys FROM w
UNION ALL
SELECT 'declared', sum(n - 1), coalesce(sum(n) FILTER (WHERE n > 1), 0), count(*) FILTER (WHERE n > 1) FROM d
UNION ALL
SELECT 'extended', sum(n - 1), coalesce(sum(n) FILTER (WHERE n > 1), 0), count(*) FILTER (WHERE n > 1) FROM x
