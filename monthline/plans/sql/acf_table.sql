-- uses: catalog
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY period) AS pos,
         count(*) OVER (PARTITION BY series_name) AS n FROM catalog
),
t AS (
  SELECT series_name, pos, value,
         count(*) OVER (PARTITION BY series_name) AS n_train,
         max(value) OVER (PARTITION BY series_name) = min(value) OVER (PARTITION BY series_name) AS constant,
         value - avg(value) OVER (PARTITION BY series_name) AS e
  FROM s WHERE pos <= floor(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE))
),
lags AS (SELECT CAST(unnest(range(0, 37)) AS INTEGER) AS lag),
prod AS (
  SELECT a.series_name, l.lag, any_value(a.n_train) AS n, any_value(a.constant) AS constant,
         sum(a.e * b.e) AS sp
  FROM t a JOIN lags l ON l.lag <= a.n_train - 1
  JOIN t b ON b.series_name = a.series_name AND b.pos = a.pos - l.lag
  GROUP BY a.series_name, l.lag
),
r AS (
  SELECT series_name, lag, n, constant,
         CASE WHEN NOT constant THEN sp / first_value(sp) OVER (PARTITION BY series_name ORDER BY lag) END AS r
  FROM prod
)
SELECT series_name, lag, r AS value,
       CASE WHEN lag >= 1 AND NOT constant THEN 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN r * r END)
            OVER (PARTITION BY series_name ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band,
       CASE WHEN constant THEN 'constant' ELSE 'ok' END AS status
FROM r
