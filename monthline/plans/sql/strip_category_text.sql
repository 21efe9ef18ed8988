WITH u AS (
  SELECT column_name, raw FROM (UNPIVOT (SELECT mes, via, frontera, pais, region, region_dos, regiones_omt,
        mceo, agrupacion_residencia, tipo_viajero FROM entry_records)
      ON mes, via, frontera, pais, region, region_dos, regiones_omt, mceo, agrupacion_residencia, tipo_viajero
      INTO NAME column_name VALUE raw)
),
c AS (SELECT column_name, raw, count(*) AS n_rows FROM u GROUP BY ALL)
SELECT column_name, raw, s AS stripped, n_rows, s <> raw AS changed
FROM (SELECT *, regexp_replace(raw, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM c)
