-- uses: clean
WITH bounds AS (SELECT min(fecha) AS lo, max(fecha) AS hi FROM clean),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM bounds),
visitors AS (SELECT * FROM clean WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL),
both_sides AS (
  SELECT pais FROM visitors WHERE fecha < DATE '2023-01-01'
  INTERSECT SELECT pais FROM visitors WHERE fecha >= DATE '2023-01-01'
),
placed AS (
  SELECT 'pais' AS market_type, pais AS market, fecha, viajero FROM visitors
  WHERE pais IN (SELECT pais FROM both_sides WHERE pais IS NOT NULL)
  UNION ALL
  SELECT 'resto', region_dos, fecha, viajero FROM visitors
  WHERE pais IS NULL OR pais NOT IN (SELECT pais FROM both_sides WHERE pais IS NOT NULL)
)
SELECT m.market_type, m.market, c.period, coalesce(sum(p.viajero), 0.0) AS value
FROM (SELECT DISTINCT market_type, market FROM placed) m CROSS JOIN calendar c
LEFT JOIN placed p ON p.market_type = m.market_type AND p.market IS NOT DISTINCT FROM m.market AND p.fecha = c.period
GROUP BY m.market_type, m.market, c.period
