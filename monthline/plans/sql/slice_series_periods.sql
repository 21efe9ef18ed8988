-- uses: catalog
SELECT * FROM catalog WHERE period BETWEEN DATE '2019-01-01' AND DATE '2020-12-01'
