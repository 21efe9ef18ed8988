-- uses: catalog
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY period) AS pos,
         count(*) OVER (PARTITION BY series_name) AS n FROM catalog
),
t AS (SELECT *, pos <= floor(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE)) AS is_train FROM s)
SELECT series_name, CAST(count(*) AS INTEGER) AS n, min(period) AS start, max(period) AS "end",
       CAST(count(*) FILTER (WHERE is_train) AS INTEGER) AS train_n,
       min(period) FILTER (WHERE is_train) AS train_start, max(period) FILTER (WHERE is_train) AS train_end,
       CAST(count(*) FILTER (WHERE NOT is_train) AS INTEGER) AS test_n,
       min(period) FILTER (WHERE NOT is_train) AS test_start, max(period) FILTER (WHERE NOT is_train) AS test_end
FROM t GROUP BY series_name
