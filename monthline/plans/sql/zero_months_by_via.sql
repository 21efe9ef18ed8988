-- uses: clean
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH)) AS DATE) AS period FROM clean
),
v AS (SELECT * FROM clean WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL AND via IS NOT NULL),
keys AS (SELECT DISTINCT via FROM v),
sums AS (SELECT via, fecha AS period, sum(viajero) AS value FROM v GROUP BY ALL),
p AS (
  SELECT k.via, cal.period, coalesce(s.value, 0.0) AS value
  FROM keys k CROSS JOIN cal LEFT JOIN sums s ON s.via = k.via AND s.period = cal.period
)
SELECT via, count(*) AS n_months, count(*) FILTER (WHERE value = 0) AS zero_months,
       min(period) FILTER (WHERE value = 0) AS first_zero,
       max(period) FILTER (WHERE value <> 0) AS last_nonzero
FROM p GROUP BY via
