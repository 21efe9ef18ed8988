-- uses: catalog
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY period) AS pos,
         count(*) OVER (PARTITION BY series_name) AS n FROM catalog
),
t AS (
  SELECT series_name, period, value, min(value) OVER (PARTITION BY series_name) > 0 AS positive
  FROM s WHERE pos <= floor(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE))
),
r AS (
  SELECT series_name,
         CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS m,
         CASE WHEN count(value) OVER w = 12 THEN stddev_samp(value) OVER w END AS sd,
         CASE WHEN positive AND count(value) OVER w = 12 THEN avg(ln(CASE WHEN positive THEN value END)) OVER w END AS lm,
         CASE WHEN positive AND count(value) OVER w = 12 THEN stddev_samp(ln(CASE WHEN positive THEN value END)) OVER w END AS lsd
  FROM t
  WINDOW w AS (PARTITION BY series_name ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT series_name,
       CASE WHEN regr_sxx(sd, m) > 0 AND regr_syy(sd, m) > 0 THEN regr_sxy(sd, m) / sqrt(regr_sxx(sd, m) * regr_syy(sd, m)) END AS corr_level,
       CASE WHEN regr_sxx(lsd, lm) > 0 AND regr_syy(lsd, lm) > 0 THEN regr_sxy(lsd, lm) / sqrt(regr_sxx(lsd, lm) * regr_syy(lsd, lm)) END AS corr_log
FROM r GROUP BY series_name
