-- uses: clean
WITH bounds AS (SELECT min(fecha) AS lo, max(fecha) AS hi FROM clean),
actual AS (
  SELECT frontera, fecha AS period, sum(viajero) AS actual FROM clean
  WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL GROUP BY ALL
),
fc AS (
  SELECT DISTINCT f.* FROM model_forecasts f, bounds b WHERE f.period BETWEEN b.lo AND b.hi
),
pts AS (
  SELECT m.fit_id, m.frontera, m.model, m.aic, m.bic, fc.period, fc.predicted,
         coalesce(a.actual, 0.0) AS actual
  FROM model_fits m LEFT JOIN fc ON fc.fit_id = m.fit_id
  LEFT JOIN actual a ON a.frontera = m.frontera AND a.period = fc.period
),
s AS (
  SELECT fit_id, frontera, model, aic, bic, count(period) AS n_points,
         count(*) FILTER (WHERE period IS NOT NULL AND predicted IS NULL) AS n_missing,
         count(*) FILTER (WHERE period IS NOT NULL AND actual = 0) AS n_zero,
         avg(abs(predicted - actual)) FILTER (WHERE period IS NOT NULL) AS mae_,
         sqrt(avg((predicted - actual) * (predicted - actual)) FILTER (WHERE period IS NOT NULL)) AS rmse_,
         avg(abs((predicted - actual) / nullif(actual, 0))) FILTER (WHERE period IS NOT NULL) * 100 AS mape_
  FROM pts GROUP BY fit_id, frontera, model, aic, bic
),
ranked AS (
  SELECT fit_id, frontera, model, CASE WHEN n_points > 0 AND n_missing = 0 THEN rmse_ END AS rmse FROM s
),
coming AS (
  SELECT DISTINCT f.fit_id, f.period, f.predicted FROM model_forecasts f, bounds b WHERE f.period > b.hi AND f.predicted IS NOT NULL
),
chosen AS (
  SELECT * FROM ranked WHERE fit_id IN (SELECT fit_id FROM coming)
  QUALIFY row_number() OVER (PARTITION BY frontera ORDER BY rmse ASC NULLS LAST, model, fit_id) = 1
)
SELECT p.frontera, c.period, h.fit_id, h.model, h.rmse, c.predicted,
       CASE WHEN c.period - INTERVAL 12 MONTH BETWEEN b.lo AND b.hi THEN coalesce(a.actual, 0.0) END AS year_before
FROM (SELECT DISTINCT frontera FROM model_fits) p CROSS JOIN bounds b
LEFT JOIN chosen h ON h.frontera = p.frontera
LEFT JOIN coming c ON c.fit_id = h.fit_id
LEFT JOIN actual a ON a.frontera = p.frontera AND a.period = c.period - INTERVAL 12 MONTH
