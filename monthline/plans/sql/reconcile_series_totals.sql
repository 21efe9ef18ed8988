-- uses: catalog
SELECT 'rows_kept' AS "check", CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM entry_records)) AS DOUBLE) AS left_value,
       CAST((SELECT count(*) FROM clean) AS DOUBLE) AS right_value,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM entry_records)) = (SELECT count(*) FROM clean) AS passed
UNION ALL
SELECT s.series_name, sum(c.value),
       any_value(CASE WHEN s.visitor_only THEN f.v ELSE f.a END),
       abs(sum(c.value) - any_value(CASE WHEN s.visitor_only THEN f.v ELSE f.a END)) < 1
FROM catalog c JOIN series_specs s USING (series_name),
     (SELECT coalesce(sum(viajero) FILTER (WHERE tipo_viajero IN ('Turista', 'Excursionista')), 0.0) AS v,
             coalesce(sum(viajero), 0.0) AS a FROM clean WHERE fecha IS NOT NULL) f
WHERE s.dimension IS NULL
GROUP BY s.series_name
