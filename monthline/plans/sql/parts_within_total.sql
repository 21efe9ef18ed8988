-- uses: catalog
WITH total AS (
  SELECT c.period, c.value FROM catalog c JOIN series_specs s USING (series_name)
  WHERE s.dimension IS NULL AND s.visitor_only
),
members AS (SELECT series_name, dimension FROM series_specs WHERE visitor_only AND dimension IS NOT NULL),
monthly AS (
  SELECT m.dimension, c.period, sum(c.value) AS gv
  FROM catalog c JOIN members m USING (series_name) GROUP BY ALL
),
per AS (
  SELECT mo.dimension, sum(mo.gv) AS group_total, sum(t.value) AS total,
         bool_and(coalesce(mo.gv <= t.value + 1e-6, false)) AS never_above
  FROM monthly mo LEFT JOIN total t USING (period) GROUP BY mo.dimension
)
SELECT m.dimension, count(*) AS n_series, any_value(p.group_total) AS group_total,
       any_value(p.total) AS total,
       CASE WHEN any_value(p.total) <> 0 THEN any_value(p.group_total) / any_value(p.total) END AS share,
       any_value(p.never_above) AS never_above
FROM members m LEFT JOIN per p USING (dimension) GROUP BY m.dimension
