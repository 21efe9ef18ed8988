WITH u AS (
  SELECT column_name, regexp_replace(raw, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS spelling
  FROM (UNPIVOT (SELECT mes, via, frontera, pais, region, region_dos, regiones_omt,
        mceo, agrupacion_residencia, tipo_viajero FROM entry_records)
      ON mes, via, frontera, pais, region, region_dos, regiones_omt, mceo, agrupacion_residencia, tipo_viajero
      INTO NAME column_name VALUE raw)
)
SELECT column_name, spelling, regexp_replace(strip_accents(lower(spelling)), '[^\x00-\x7F]', '', 'g') AS text_key,
       count(*) AS n_rows
FROM u GROUP BY column_name, spelling
