-- Catalog series over the clean rows: every series_specs row and every month from the
-- smallest to the largest clean month, summing travellers of matching rows (visitor
-- types only when visitor_only), 0 where nothing matches.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH)) AS DATE) AS period
  FROM clean
),
matched AS (
  SELECT s.series_name, c.fecha AS period, c.viajero
  FROM clean c JOIN series_specs s
    ON (s.dimension IS NULL
        OR (s.dimension = 'frontera' AND c.frontera = s.dim_value)
        OR (s.dimension = 'pais' AND c.pais = s.dim_value)
        OR (s.dimension = 'via' AND c.via = s.dim_value))
   AND (NOT s.visitor_only OR c.tipo_viajero IN ('Turista', 'Excursionista'))
  WHERE c.fecha IS NOT NULL
),
sums AS (SELECT series_name, period, sum(viajero) AS value FROM matched GROUP BY ALL)
SELECT s.series_name, cal.period, coalesce(sums.value, 0.0) AS value
FROM series_specs s CROSS JOIN cal
LEFT JOIN sums ON sums.series_name = s.series_name AND sums.period = cal.period
