-- uses: clean
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH)) AS DATE) AS period FROM clean
),
v AS (SELECT * FROM clean WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL AND pais IS NOT NULL),
keys AS (SELECT DISTINCT pais FROM v),
sums AS (SELECT pais, fecha AS period, sum(viajero) AS value FROM v GROUP BY ALL),
p AS (
  SELECT k.pais, cal.period, coalesce(s.value, 0.0) AS value
  FROM keys k CROSS JOIN cal LEFT JOIN sums s ON s.pais = k.pais AND s.period = cal.period
),
agg AS (
  SELECT pais,
         coalesce(sum(value) FILTER (WHERE year(period) = 2019), 0.0) AS base_total,
         coalesce(sum(value) FILTER (WHERE year(period) = 2020), 0.0) AS shock_total,
         avg(value) FILTER (WHERE year(period) = 2019) AS base_mean
  FROM p GROUP BY pais
),
r AS (
  SELECT p.pais, min(p.period) AS recovery_period FROM p JOIN agg USING (pais)
  WHERE p.period > DATE '2020-03-01' AND p.value >= agg.base_mean GROUP BY p.pais
)
SELECT agg.pais, base_total, shock_total,
       CASE WHEN base_total <> 0 THEN (1 - shock_total / base_total) * 100 END AS drop_pct,
       base_mean, r.recovery_period,
       CAST(date_diff('month', DATE '2020-03-01', r.recovery_period) AS INTEGER) AS months_elapsed
FROM agg LEFT JOIN r USING (pais)
