-- Clean entry rows: one row per distinct delivered row, month-start date, categorical
-- text stripped of Unicode white space at both ends and unified to the spelling with
-- the most rows among those sharing a non-empty comparison key (ties: smallest by
-- code point), measure parsed when it is a plain decimal number.
-- The key here folds accents with strip_accents, which agrees with NFKD on accented
-- Latin letters, case and CJK text (the spellings these tables hold).
WITH raw AS (SELECT DISTINCT * FROM entry_records),
stripped AS (
  SELECT
    CASE WHEN mes_cod BETWEEN 1 AND 12 THEN make_date(anio, mes_cod, 1) END AS fecha,
    anio, mes_cod,
    regexp_replace(mes, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS mes,
    regexp_replace(via, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS via,
    regexp_replace(frontera, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS frontera,
    regexp_replace(pais, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS pais,
    regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS region,
    regexp_replace(region_dos, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS region_dos,
    regexp_replace(regiones_omt, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS regiones_omt,
    regexp_replace(mceo, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS mceo,
    regexp_replace(agrupacion_residencia, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS agrupacion_residencia,
    regexp_replace(tipo_viajero, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tipo_viajero,
    regexp_replace(viajero, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS viajero_text,
    source_file, source_row, delivered_at
  FROM raw
),
spellings AS (
  SELECT column_name, spelling, count(*) AS n_rows
  FROM (UNPIVOT (SELECT mes, via, frontera, pais, region, region_dos, regiones_omt, mceo,
                        agrupacion_residencia, tipo_viajero FROM stripped)
        ON mes, via, frontera, pais, region, region_dos, regiones_omt, mceo,
           agrupacion_residencia, tipo_viajero
        INTO NAME column_name VALUE spelling)
  GROUP BY column_name, spelling
),
keyed AS (
  SELECT column_name, spelling, n_rows,
         regexp_replace(strip_accents(lower(spelling)), '[^\x00-\x7F]', '', 'g') AS text_key
  FROM spellings
),
variants AS (
  SELECT column_name, spelling AS variant, canonical, n_rows
  FROM (
    SELECT column_name, spelling, n_rows,
           first_value(spelling) OVER (PARTITION BY column_name, text_key ORDER BY n_rows DESC, spelling
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS canonical
    FROM keyed WHERE text_key <> ''
  ) WHERE spelling <> canonical
)
SELECT
  s.fecha, s.anio, s.mes_cod,
  coalesce(v1.canonical, s.mes) AS mes,
  coalesce(v2.canonical, s.via) AS via,
  coalesce(v3.canonical, s.frontera) AS frontera,
  coalesce(v4.canonical, s.pais) AS pais,
  coalesce(v5.canonical, s.region) AS region,
  coalesce(v6.canonical, s.region_dos) AS region_dos,
  coalesce(v7.canonical, s.regiones_omt) AS regiones_omt,
  coalesce(v8.canonical, s.mceo) AS mceo,
  coalesce(v9.canonical, s.agrupacion_residencia) AS agrupacion_residencia,
  coalesce(v10.canonical, s.tipo_viajero) AS tipo_viajero,
  CASE WHEN regexp_full_match(s.viajero_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(s.viajero_text AS DOUBLE) END AS viajero,
  s.source_file, s.source_row, s.delivered_at
FROM stripped s
LEFT JOIN variants v1 ON v1.column_name = 'mes' AND v1.variant = s.mes
LEFT JOIN variants v2 ON v2.column_name = 'via' AND v2.variant = s.via
LEFT JOIN variants v3 ON v3.column_name = 'frontera' AND v3.variant = s.frontera
LEFT JOIN variants v4 ON v4.column_name = 'pais' AND v4.variant = s.pais
LEFT JOIN variants v5 ON v5.column_name = 'region' AND v5.variant = s.region
LEFT JOIN variants v6 ON v6.column_name = 'region_dos' AND v6.variant = s.region_dos
LEFT JOIN variants v7 ON v7.column_name = 'regiones_omt' AND v7.variant = s.regiones_omt
LEFT JOIN variants v8 ON v8.column_name = 'mceo' AND v8.variant = s.mceo
LEFT JOIN variants v9 ON v9.column_name = 'agrupacion_residencia' AND v9.variant = s.agrupacion_residencia
LEFT JOIN variants v10 ON v10.column_name = 'tipo_viajero' AND v10.variant = s.tipo_viajero
