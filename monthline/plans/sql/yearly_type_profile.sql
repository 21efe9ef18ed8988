-- uses: clean
SELECT CAST(year(fecha) AS INTEGER) AS year, tipo_viajero, count(*) AS n_rows,
       coalesce(sum(viajero), 0.0) AS travellers, count(DISTINCT pais) AS n_pais,
       count(DISTINCT frontera) AS n_frontera
FROM clean WHERE fecha IS NOT NULL GROUP BY ALL
