-- uses: catalog
SELECT series_name, period, value FROM catalog
