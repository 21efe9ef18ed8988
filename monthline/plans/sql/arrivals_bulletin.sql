-- uses: clean
-- Each level is summed from the rows by itself; earlier figures are looked up by month.
WITH bounds AS (SELECT min(fecha) AS lo, max(fecha) AS hi FROM clean),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM bounds),
visitors AS (
  SELECT fecha, via, region_dos, viajero, coalesce(region_dos NOT IN ('0', 'Cruceristas'), false) AS has_area
  FROM clean WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL
),
leveled AS (
  SELECT 'total' AS level, NULL AS via, NULL AS region_dos, fecha, viajero FROM visitors
  UNION ALL SELECT 'via', via, NULL, fecha, viajero FROM visitors
  UNION ALL SELECT 'area', NULL, region_dos, fecha, viajero FROM visitors WHERE has_area
  UNION ALL SELECT 'via_area', via, region_dos, fecha, viajero FROM visitors WHERE has_area
),
panel AS (
  SELECT g.level, g.via, g.region_dos, c.period, coalesce(sum(l.viajero), 0.0) AS visitors
  FROM (SELECT DISTINCT level, via, region_dos FROM leveled) g CROSS JOIN calendar c
  LEFT JOIN leveled l ON l.level = g.level AND l.via IS NOT DISTINCT FROM g.via
    AND l.region_dos IS NOT DISTINCT FROM g.region_dos AND l.fecha = c.period
  GROUP BY ALL
),
running AS (
  SELECT a.level, a.via, a.region_dos, a.period, a.visitors, sum(b.visitors) AS ytd
  FROM panel a JOIN panel b ON a.level = b.level AND a.via IS NOT DISTINCT FROM b.via
    AND a.region_dos IS NOT DISTINCT FROM b.region_dos AND year(a.period) = year(b.period) AND b.period <= a.period
  GROUP BY ALL
)
SELECT n.level, n.via, n.region_dos, n.period, n.visitors, n.ytd, p.visitors AS visitors_prev,
       CASE WHEN make_date(year(n.period) - 1, 1, 1) >= (SELECT lo FROM bounds) THEN p.ytd END AS ytd_prev,
       100 * (n.visitors / nullif(p.visitors, 0) - 1) AS visitors_change_pct,
       CASE WHEN make_date(year(n.period) - 1, 1, 1) >= (SELECT lo FROM bounds)
            THEN 100 * (n.ytd / nullif(p.ytd, 0) - 1) END AS ytd_change_pct
FROM running n LEFT JOIN running p ON n.level = p.level AND n.via IS NOT DISTINCT FROM p.via
  AND n.region_dos IS NOT DISTINCT FROM p.region_dos AND p.period = n.period - INTERVAL 12 MONTH
