WITH c AS (
  SELECT count(*) AS n,
         count(*) - count(anio) AS anio, count(*) - count(mes_cod) AS mes_cod,
         count(*) - count(mes) AS mes, count(*) - count(via) AS via,
         count(*) - count(frontera) AS frontera, count(*) - count(pais) AS pais,
         count(*) - count(region) AS region, count(*) - count(region_dos) AS region_dos,
         count(*) - count(regiones_omt) AS regiones_omt, count(*) - count(mceo) AS mceo,
         count(*) - count(agrupacion_residencia) AS agrupacion_residencia,
         count(*) - count(tipo_viajero) AS tipo_viajero, count(*) - count(viajero) AS viajero,
         count(*) - count(source_file) AS source_file, count(*) - count(source_row) AS source_row,
         count(*) - count(delivered_at) AS delivered_at
  FROM entry_records
),
u AS (
  SELECT n, column_name, n_null FROM (UNPIVOT c ON anio, mes_cod, mes, via, frontera, pais, region,
      region_dos, regiones_omt, mceo, agrupacion_residencia, tipo_viajero, viajero, source_file,
      source_row, delivered_at INTO NAME column_name VALUE n_null)
)
SELECT column_name, n_null, CAST(n_null AS DOUBLE) / n AS share_null FROM u
UNION ALL
SELECT 'total', sum(n_null), CAST(sum(n_null) AS DOUBLE) / (any_value(n) * 16) FROM u
