-- uses: catalog
SELECT series_name, period, value,
       CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS rolling_mean,
       CASE WHEN count(value) OVER w = 12 THEN stddev_samp(value) OVER w END AS rolling_std
FROM catalog
WINDOW w AS (PARTITION BY series_name ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
