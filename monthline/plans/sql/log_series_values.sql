-- uses: catalog
SELECT series_name, period, value, CASE WHEN value > 0 THEN ln(value) END AS log_value FROM catalog
