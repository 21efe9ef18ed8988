-- uses: catalog
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY period) AS pos,
         count(*) OVER (PARTITION BY series_name) AS n
  FROM catalog
),
parts AS (
  SELECT series_name, 'all' AS part, period, value FROM s
  UNION ALL
  SELECT series_name, 'train' AS part, period, value FROM s
  WHERE pos <= floor(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE))
)
SELECT series_name, part,
       min(value) AS min_value, arg_min(period, (value, period)) AS min_period,
       max(value) AS max_value, arg_min(period, (-value, period)) AS max_period
FROM parts WHERE value IS NOT NULL GROUP BY series_name, part
