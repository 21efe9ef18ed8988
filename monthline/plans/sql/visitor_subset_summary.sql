-- uses: clean
SELECT count(*) FILTER (WHERE tipo_viajero IN ('Turista', 'Excursionista')) AS kept_rows,
       count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE tipo_viajero IN ('Turista', 'Excursionista')) AS DOUBLE) / count(*) AS kept_share,
       coalesce(sum(viajero) FILTER (WHERE tipo_viajero IN ('Turista', 'Excursionista')), 0.0) AS kept_travellers,
       coalesce(sum(viajero), 0.0) AS total_travellers
FROM clean
