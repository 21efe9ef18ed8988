WITH r AS (
  SELECT DISTINCT ON (source_file, source_row) * FROM entry_records
),
s AS (
  SELECT regexp_replace(frontera, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS frontera,
         CASE WHEN mes_cod BETWEEN 1 AND 12 THEN make_date(anio, mes_cod, 1) END AS month,
         regexp_replace(tipo_viajero, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tipo,
         regexp_replace(viajero, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
  FROM r
)
SELECT frontera, month,
       coalesce(sum(CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END), 0.0) AS value,
       count(*) AS n_rows
FROM s WHERE month IS NOT NULL AND frontera IS NOT NULL AND tipo IN ('Turista', 'Excursionista')
GROUP BY frontera, month
