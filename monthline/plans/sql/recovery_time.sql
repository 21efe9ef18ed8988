-- uses: catalog
WITH b AS (
  SELECT series_name, avg(value) FILTER (WHERE year(period) = 2019) AS base_mean
  FROM catalog GROUP BY series_name
),
r AS (
  SELECT c.series_name, min(c.period) AS recovery_period
  FROM catalog c JOIN b USING (series_name)
  WHERE c.period > DATE '2020-03-01' AND c.value >= b.base_mean GROUP BY c.series_name
)
SELECT b.series_name, b.base_mean, r.recovery_period,
       CAST(date_diff('month', DATE '2020-03-01', r.recovery_period) AS INTEGER) AS months_elapsed
FROM b LEFT JOIN r USING (series_name)
