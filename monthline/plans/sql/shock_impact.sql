-- uses: catalog
SELECT series_name,
       coalesce(sum(value) FILTER (WHERE year(period) = 2019), 0.0) AS base_total,
       coalesce(sum(value) FILTER (WHERE year(period) = 2020), 0.0) AS shock_total,
       CASE WHEN coalesce(sum(value) FILTER (WHERE year(period) = 2019), 0.0) <> 0
            THEN (1 - coalesce(sum(value) FILTER (WHERE year(period) = 2020), 0.0)
                      / sum(value) FILTER (WHERE year(period) = 2019)) * 100 END AS drop_pct
FROM catalog GROUP BY series_name
