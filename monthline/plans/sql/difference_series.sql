-- uses: catalog
SELECT series_name, period, value,
       value - lag(value, 1) OVER w AS d1,
       value - lag(value, 12) OVER w AS d12,
       (value - lag(value, 12) OVER w) - (lag(value, 1) OVER w - lag(value, 13) OVER w) AS d1_12
FROM catalog WINDOW w AS (PARTITION BY series_name ORDER BY period)
