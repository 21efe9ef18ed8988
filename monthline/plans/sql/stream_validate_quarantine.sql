WITH r AS (SELECT DISTINCT ON (source_file, source_row) * FROM entry_records),
m AS (
  SELECT *, regexp_replace(viajero, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
  FROM r
),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END AS measure FROM m),
q AS (
  SELECT source_file, source_row, viajero,
         CASE WHEN NOT coalesce(mes_cod BETWEEN 1 AND 12, false) THEN 'month_code_valid'
              WHEN measure IS NULL THEN 'measure_numeric'
              WHEN NOT coalesce(measure >= 0, false) THEN 'measure_not_negative'
              WHEN via IS NULL OR frontera IS NULL OR pais IS NULL OR tipo_viajero IS NULL
                OR regexp_replace(via, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
                OR regexp_replace(frontera, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
                OR regexp_replace(pais, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
                OR regexp_replace(tipo_viajero, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
              THEN 'keys_present' END AS reason
  FROM p
)
SELECT source_file, source_row, reason, viajero FROM q WHERE reason IS NOT NULL
