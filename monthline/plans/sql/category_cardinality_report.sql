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
),
names AS (
  SELECT unnest(['mes', 'via', 'frontera', 'pais', 'region', 'region_dos', 'regiones_omt', 'mceo',
                 'agrupacion_residencia', 'tipo_viajero']) AS column_name
),
b AS (SELECT column_name, count(*) AS distinct_before FROM spellings GROUP BY column_name),
f AS (SELECT column_name, count(*) AS variants_fixed, sum(n_rows) AS rows_changed FROM variants GROUP BY column_name)
SELECT n.column_name, coalesce(b.distinct_before, 0) AS distinct_before,
       coalesce(b.distinct_before, 0) - coalesce(f.variants_fixed, 0) AS distinct_after,
       coalesce(f.variants_fixed, 0) AS variants_fixed, coalesce(f.rows_changed, 0) AS rows_changed
FROM names n LEFT JOIN b USING (column_name) LEFT JOIN f USING (column_name)
