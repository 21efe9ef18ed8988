-- uses: clean
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH)) AS DATE) AS period FROM clean
),
t AS (
  SELECT pais, coalesce(sum(viajero), 0.0) AS total FROM clean
  WHERE tipo_viajero IN ('Turista', 'Excursionista') AND pais IS NOT NULL
    AND pais NOT IN ('Valdoria', 'Cruceristas')
  GROUP BY pais
),
top AS (
  SELECT pais, CAST(row_number() OVER (ORDER BY total DESC, pais) AS INTEGER) AS rank
  FROM t ORDER BY total DESC, pais LIMIT 3
),
sums AS (
  SELECT pais, fecha AS period, sum(viajero) AS value FROM clean
  WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL GROUP BY ALL
)
SELECT top.pais, top.rank, cal.period, coalesce(sums.value, 0.0) AS value
FROM top CROSS JOIN cal LEFT JOIN sums ON sums.pais = top.pais AND sums.period = cal.period
