WITH r AS (
  SELECT make_date(anio, mes_cod, 1) AS month, source_file, delivered_at
  FROM (SELECT DISTINCT * FROM entry_records) WHERE mes_cod BETWEEN 1 AND 12
),
l AS (
  SELECT month, source_file,
         CAST(floor(epoch(delivered_at - CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400.0) AS BIGINT) AS lateness
  FROM r
)
SELECT month, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       min(lateness) AS min_lateness_days, max(lateness) AS max_lateness_days,
       count(*) FILTER (WHERE lateness > 60) AS n_late
FROM l GROUP BY month
