-- uses: clean
SELECT 'pais' AS column_name, 'Cruceristas' AS sentinel,
       count(*) FILTER (WHERE pais = 'Cruceristas') AS n_rows,
       coalesce(sum(viajero) FILTER (WHERE pais = 'Cruceristas'), 0.0) AS travellers FROM clean
UNION ALL
SELECT 'region_dos', 'Cruceristas', count(*) FILTER (WHERE region_dos = 'Cruceristas'),
       coalesce(sum(viajero) FILTER (WHERE region_dos = 'Cruceristas'), 0.0) FROM clean
UNION ALL
SELECT 'region', '0', count(*) FILTER (WHERE region = '0'),
       coalesce(sum(viajero) FILTER (WHERE region = '0'), 0.0) FROM clean
