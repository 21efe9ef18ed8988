-- uses: clean
WITH k AS (
  SELECT fecha, via, frontera, pais, tipo_viajero, count(*) AS n
  FROM clean GROUP BY ALL HAVING count(*) > 1
),
rows_ AS (
  SELECT c.* FROM clean c JOIN k
    ON c.fecha IS NOT DISTINCT FROM k.fecha AND c.via IS NOT DISTINCT FROM k.via
   AND c.frontera IS NOT DISTINCT FROM k.frontera AND c.pais IS NOT DISTINCT FROM k.pais
   AND c.tipo_viajero IS NOT DISTINCT FROM k.tipo_viajero
)
SELECT (SELECT count(*) FROM rows_) AS affected_rows,
       (SELECT count(*) FROM k) AS repeated_keys,
       (SELECT coalesce(sum(viajero), 0.0) FROM rows_) AS travellers,
       (SELECT coalesce(list(DISTINCT CAST(anio AS INTEGER) ORDER BY CAST(anio AS INTEGER)) FILTER (WHERE anio IS NOT NULL), []) FROM rows_) AS years
