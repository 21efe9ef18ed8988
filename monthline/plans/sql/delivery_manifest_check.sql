WITH r AS (
  SELECT source_file, CASE WHEN mes_cod BETWEEN 1 AND 12 THEN make_date(anio, mes_cod, 1) END AS month
  FROM entry_records
),
agg AS (
  SELECT r.source_file, count(*) AS received_rows, min(r.month) AS first_month, max(r.month) AS last_month,
         count(*) FILTER (WHERE r.month IS NOT NULL AND (r.month < m.period_from OR r.month > m.period_to)) AS outside
  FROM r LEFT JOIN delivery_manifest m USING (source_file) GROUP BY r.source_file
)
SELECT coalesce(m.source_file, a.source_file) AS source_file, m.declared_rows,
       coalesce(a.received_rows, 0) AS received_rows, a.first_month, a.last_month,
       CASE WHEN m.source_file IS NOT NULL THEN coalesce(a.outside, 0) END AS outside_period,
       CASE WHEN m.source_file IS NOT NULL AND coalesce(a.received_rows, 0) = 0 THEN 'missing'
            WHEN m.source_file IS NULL THEN 'unannounced'
            WHEN m.declared_rows IS NULL THEN 'unknown'
            WHEN m.declared_rows = coalesce(a.received_rows, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM delivery_manifest m FULL OUTER JOIN agg a ON a.source_file = m.source_file
