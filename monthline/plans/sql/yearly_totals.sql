-- uses: catalog
SELECT series_name, CAST(date_trunc('year', period) AS DATE) AS year_start, sum(value) AS total,
       count(*) AS n_periods
FROM catalog GROUP BY ALL
