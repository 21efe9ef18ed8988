-- uses: catalog
SELECT series_name, sum(value) AS total, median(value) AS median,
       count(*) FILTER (WHERE value = 0) AS zero_months
FROM catalog GROUP BY series_name
