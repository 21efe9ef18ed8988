-- uses: clean
WITH market AS (SELECT * FROM clean WHERE pais <> 'Cruceristas'),
cells AS (
  UNPIVOT (SELECT pais, region, region_dos, regiones_omt, mceo FROM market) ON region, region_dos, regiones_omt, mceo INTO NAME area VALUE v
),
votes AS (SELECT pais, area, v, count(*) AS n FROM cells WHERE v NOT IN ('', '0', 'Cruceristas') GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pais, area ORDER BY n DESC, v) AS place FROM votes),
chosen AS (
  SELECT pais, max(v) FILTER (WHERE area = 'region') AS region, max(v) FILTER (WHERE area = 'region_dos') AS region_dos,
         max(v) FILTER (WHERE area = 'regiones_omt') AS regiones_omt, max(v) FILTER (WHERE area = 'mceo') AS mceo
  FROM ranked WHERE place = 1 GROUP BY pais
),
judged AS (
  SELECT m.pais, m.fecha, c.region, c.region_dos, c.regiones_omt, c.mceo,
         list_transform([m.region, m.region_dos, m.regiones_omt, m.mceo], lambda x: CASE WHEN x NOT IN ('', '0', 'Cruceristas') THEN x END) AS own
  FROM market m LEFT JOIN chosen c USING (pais)
)
SELECT pais, region, region_dos, regiones_omt, mceo, count(*) AS n_rows,
       count(*) FILTER (WHERE own[1] IS NULL OR own[2] IS NULL OR own[3] IS NULL OR own[4] IS NULL) AS n_gaps,
       count(*) FILTER (WHERE own[1] <> region OR own[2] <> region_dos OR own[3] <> regiones_omt OR own[4] <> mceo) AS n_conflicts,
       min(fecha) AS first_month, max(fecha) AS last_month
FROM judged GROUP BY ALL
