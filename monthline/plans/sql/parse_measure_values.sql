WITH c AS (SELECT viajero AS raw, count(*) AS n_rows FROM entry_records GROUP BY viajero),
s AS (SELECT *, regexp_replace(raw, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM c)
SELECT raw, CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END AS parsed,
       coalesce(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?'), false) AS numeric, n_rows
FROM s
