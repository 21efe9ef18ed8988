-- uses: clean
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH)) AS DATE) AS period FROM clean
),
v AS (SELECT * FROM clean WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL AND pais IS NOT NULL),
keys AS (SELECT DISTINCT pais AS dim_value FROM v),
sums AS (SELECT pais AS dim_value, fecha AS period, sum(viajero) AS value FROM v GROUP BY ALL)
SELECT k.dim_value, cal.period, coalesce(s.value, 0.0) AS value
FROM keys k CROSS JOIN cal LEFT JOIN sums s ON s.dim_value = k.dim_value AND s.period = cal.period
