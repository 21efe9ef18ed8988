-- uses: catalog
WITH total AS (
  SELECT c.period, c.value AS tv FROM catalog c JOIN series_specs s USING (series_name)
  WHERE s.dimension IS NULL AND s.visitor_only
),
grand AS (SELECT sum(tv) AS g FROM total),
fact AS (
  SELECT coalesce(sum(viajero), 0.0) AS f FROM clean
  WHERE fecha IS NOT NULL AND tipo_viajero IN ('Turista', 'Excursionista')
),
per AS (
  SELECT c.series_name, sum(c.value) AS total, median(c.value) AS median,
         count(*) FILTER (WHERE c.value = 0) AS zero_months, count(*) AS n_months,
         bool_and(coalesce(c.value <= t.tv + 1e-6, false)) AS within
  FROM catalog c LEFT JOIN total t USING (period) GROUP BY c.series_name
)
SELECT p.series_name, p.total, p.median, p.zero_months, p.n_months,
       CASE WHEN grand.g <> 0 THEN p.total / grand.g END AS share,
       CASE WHEN s.visitor_only THEN p.within END AS within_total,
       fact.f AS fact_total, abs(grand.g - fact.f) < 1 AS reconciled
FROM per p JOIN series_specs s USING (series_name), grand, fact
