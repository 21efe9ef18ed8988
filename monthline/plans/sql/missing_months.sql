-- uses: clean
WITH r AS (SELECT DISTINCT frontera, fecha FROM clean WHERE fecha IS NOT NULL AND frontera IS NOT NULL),
b AS (SELECT frontera, min(fecha) AS lo, max(fecha) AS hi FROM r GROUP BY frontera),
g AS (SELECT frontera, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM b)
SELECT g.frontera, g.missing_month FROM g
LEFT JOIN r ON r.frontera = g.frontera AND r.fecha = g.missing_month WHERE r.fecha IS NULL
