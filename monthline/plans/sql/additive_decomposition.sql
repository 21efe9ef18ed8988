-- uses: catalog
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY period) AS pos,
         count(*) OVER (PARTITION BY series_name) AS n FROM catalog
),
t AS (
  SELECT series_name, period, value, pos,
         count(*) OVER (PARTITION BY series_name) AS n_train,
         (sum(value) OVER (PARTITION BY series_name ORDER BY period ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
          + 0.5 * (lag(value, 6) OVER o + lead(value, 6) OVER o)) / 12.0 AS trend
  FROM s WHERE pos <= floor(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE))
  WINDOW o AS (PARTITION BY series_name ORDER BY period)
),
pm AS (SELECT series_name, (pos - 1) % 12 AS k, avg(value - trend) AS m FROM t GROUP BY ALL),
sea AS (SELECT series_name, k, m - avg(m) OVER (PARTITION BY series_name) AS seasonal FROM pm)
SELECT t.series_name, t.period, t.value,
       CASE WHEN n_train >= 24 THEN t.trend END AS trend,
       CASE WHEN n_train >= 24 THEN sea.seasonal END AS seasonal,
       CASE WHEN n_train >= 24 THEN t.value - t.trend - sea.seasonal END AS resid,
       CASE WHEN n_train >= 24 THEN 'ok' ELSE 'too_short' END AS status
FROM t JOIN sea ON sea.series_name = t.series_name AND sea.k = (t.pos - 1) % 12
