-- uses: catalog
WITH q AS (
  SELECT series_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM catalog GROUP BY series_name
)
SELECT c.series_name, c.period, c.value, q.q1, q.q3,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper,
       (c.value < q.q1 - 1.5 * (q.q3 - q.q1)) OR (c.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM catalog c JOIN q USING (series_name)
