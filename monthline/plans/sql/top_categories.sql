-- uses: clean
WITH t AS (
  SELECT pais AS category, coalesce(sum(viajero), 0.0) AS total FROM clean
  WHERE tipo_viajero IN ('Turista', 'Excursionista') AND pais IS NOT NULL
    AND pais NOT IN ('Valdoria', 'Cruceristas')
  GROUP BY pais
)
SELECT category, total, CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS rank
FROM t ORDER BY total DESC, category LIMIT 10
