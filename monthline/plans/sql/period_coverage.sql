-- uses: clean
WITH r AS (SELECT * FROM clean WHERE fecha IS NOT NULL AND frontera IS NOT NULL),
a AS (
  SELECT frontera, min(fecha) AS first_month, max(fecha) AS last_month,
         count(DISTINCT fecha) AS n_months, count(*) AS n_rows FROM r GROUP BY frontera
  UNION ALL
  SELECT NULL, min(fecha), max(fecha), count(DISTINCT fecha), count(*) FROM r
)
SELECT frontera, first_month, last_month, n_months,
       date_diff('month', first_month, last_month) + 1 AS expected_months,
       n_months = date_diff('month', first_month, last_month) + 1 AS complete, n_rows
FROM a
