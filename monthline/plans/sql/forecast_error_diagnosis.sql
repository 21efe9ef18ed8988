-- uses: clean
-- Errors meet by the months between them, not as arrays.
WITH bounds AS (SELECT min(fecha) AS lo, max(fecha) AS hi FROM clean),
actual AS (
  SELECT frontera, fecha AS period, coalesce(sum(viajero), 0.0) AS actual FROM clean
  WHERE tipo_viajero IN ('Turista', 'Excursionista') AND fecha IS NOT NULL GROUP BY ALL
),
errors AS (
  SELECT m.fit_id, f.period, coalesce(a.actual, 0.0) AS actual, coalesce(a.actual, 0.0) - f.predicted AS e
  FROM model_fits m JOIN (SELECT DISTINCT * FROM model_forecasts) f USING (fit_id) CROSS JOIN bounds b
  LEFT JOIN actual a ON a.frontera = m.frontera AND a.period = f.period
  WHERE f.period BETWEEN b.lo AND b.hi AND f.predicted IS NOT NULL
),
s AS (
  SELECT fit_id, count(*) AS n, avg(e) AS bias, sum(e) AS total, sum(actual) AS visitors, max(e) > min(e) AS varied
  FROM errors GROUP BY fit_id
),
d AS (SELECT fit_id, period, e - bias AS d FROM errors JOIN s USING (fit_id) WHERE n > 12 AND varied),
r AS (
  SELECT x.fit_id, date_diff('month', y.period, x.period) AS k, sum(x.d * y.d) AS product
  FROM d x JOIN d y ON x.fit_id = y.fit_id AND date_diff('month', y.period, x.period) BETWEEN 0 AND 12
  GROUP BY ALL
),
lb AS (
  SELECT fit_id, any_value(n) * (any_value(n) + 2) * sum((r.product / r0.product) ** 2 / (n - r.k)) FILTER (WHERE r.k > 0) AS q
  FROM r JOIN (SELECT fit_id, product FROM r WHERE k = 0) r0 USING (fit_id) JOIN s USING (fit_id) GROUP BY fit_id
),
p AS (
  SELECT fit_id, q, exp(-q / 2) * (1 + q / 2 + (q / 2) ** 2 / 2 + (q / 2) ** 3 / 6 + (q / 2) ** 4 / 24 + (q / 2) ** 5 / 120) AS tail
  FROM lb
)
SELECT m.fit_id, m.frontera, m.model, coalesce(s.n, 0) AS n_errors, s.bias, 100 * s.total / nullif(s.visitors, 0) AS bias_pct,
       p.q AS lb_stat, p.tail AS lb_p, p.tail >= 0.05 AS uncorrelated
FROM model_fits m LEFT JOIN s USING (fit_id) LEFT JOIN p USING (fit_id)
