-- uses: catalog
SELECT series_name, period, value, CAST(pos AS INTEGER) AS position,
       CASE WHEN pos <= floor(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY period) AS pos,
             count(*) OVER (PARTITION BY series_name) AS n FROM catalog)
