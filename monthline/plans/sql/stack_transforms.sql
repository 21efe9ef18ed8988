-- uses: catalog
WITH p AS (
  SELECT series_name, period, value,
         CASE WHEN min(value) OVER (PARTITION BY series_name) > 0 THEN ln(value) END AS lv
  FROM catalog
),
w AS (
  SELECT series_name, period, value AS level, lv AS log,
         lv - lag(lv, 1) OVER o AS dlog, lv - lag(lv, 12) OVER o AS d12log,
         (lv - lag(lv, 12) OVER o) - (lag(lv, 1) OVER o - lag(lv, 13) OVER o) AS dd12log
  FROM p WINDOW o AS (PARTITION BY series_name ORDER BY period)
)
SELECT series_name, transform, period, value
FROM (UNPIVOT w ON level, log, dlog, d12log, dd12log INTO NAME transform VALUE value)
WHERE value IS NOT NULL
