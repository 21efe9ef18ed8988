WITH m AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(viajero, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
                  THEN CAST(regexp_replace(viajero, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS measure
  FROM entry_records
),
c AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(mes_cod BETWEEN 1 AND 12, false)) AS month_code_valid,
         count(*) FILTER (WHERE measure IS NULL) AS measure_numeric,
         count(*) FILTER (WHERE NOT coalesce(measure >= 0, false)) AS measure_not_negative,
         count(*) FILTER (WHERE via IS NULL OR frontera IS NULL OR pais IS NULL OR tipo_viajero IS NULL
             OR regexp_replace(via, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
             OR regexp_replace(frontera, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
             OR regexp_replace(pais, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
             OR regexp_replace(tipo_viajero, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '') AS keys_present
  FROM m
)
SELECT rule, n_failed, n_failed = 0 AS passed
FROM (UNPIVOT c ON month_code_valid, measure_numeric, measure_not_negative, keys_present
      INTO NAME rule VALUE n_failed)
