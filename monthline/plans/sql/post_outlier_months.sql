-- uses: clean
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH)) AS DATE) AS period FROM clean
),
v AS (SELECT * FROM clean WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL AND frontera IS NOT NULL),
keys AS (SELECT DISTINCT frontera FROM v),
sums AS (SELECT frontera, fecha AS period, sum(viajero) AS value FROM v GROUP BY ALL),
p AS (
  SELECT k.frontera, cal.period, coalesce(s.value, 0.0) AS value
  FROM keys k CROSS JOIN cal LEFT JOIN sums s ON s.frontera = k.frontera AND s.period = cal.period
),
q AS (SELECT frontera, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM p GROUP BY frontera)
SELECT p.frontera, p.period, p.value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM p JOIN q USING (frontera)
WHERE p.value < q1 - 1.5 * (q3 - q1) OR p.value > q3 + 1.5 * (q3 - q1)
