-- uses: catalog
SELECT series_name, period, value,
       CASE WHEN period BETWEEN DATE '2020-03-01' AND DATE '2021-12-01' THEN 'pandemia'
            WHEN period >= DATE '2023-01-01' THEN 'cambio_metodo' END AS label
FROM catalog
