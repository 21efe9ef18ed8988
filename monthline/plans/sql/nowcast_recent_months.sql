-- uses: clean
-- The revisions of a month, and what was known of it at every age.
WITH revisions AS (
  -- Every file is applied again for every month it touches: the last file up to it holds a key's rows.
  WITH files AS (SELECT source_file, min(delivered_at) AS d FROM clean GROUP BY source_file),
  held AS (
    SELECT fecha, via, frontera, pais, tipo_viajero, agrupacion_residencia, {'d': f.d, 'f': source_file} AS file, sum(viajero) AS viajero
    FROM clean JOIN files f USING (source_file) WHERE fecha IS NOT NULL GROUP BY ALL
  ),
  steps AS (SELECT DISTINCT fecha, file FROM held),
  standing AS (
    SELECT s.fecha, s.file, h.tipo_viajero, max(h.file) = s.file AS delivered, count(*) AS n_files, max_by(coalesce(h.viajero, 0.0), h.file) AS viajero
    FROM steps s JOIN held h ON h.fecha = s.fecha AND h.file <= s.file
    GROUP BY s.fecha, s.file, h.via, h.frontera, h.pais, h.tipo_viajero, h.agrupacion_residencia
  ),
  totals AS (
    SELECT fecha, file, count(*) FILTER (WHERE delivered AND n_files = 1) AS new_keys,
           count(*) FILTER (WHERE delivered AND n_files > 1) AS replaced_keys,
           coalesce(sum(viajero) FILTER (WHERE tipo_viajero IN ('Turista', 'Excursionista')), 0.0) AS total
    FROM standing GROUP BY fecha, file
  )
  SELECT fecha, file.f AS source_file, CAST(row_number() OVER (PARTITION BY fecha ORDER BY file) AS INTEGER) AS revision,
         file.d AS delivered_at, new_keys, replaced_keys, total, lag(total) OVER (PARTITION BY fecha ORDER BY file) AS previous_total
  FROM totals
),
months AS (
  SELECT fecha, date_diff('month', fecha, DATE '2026-08-01') - 1 AS age, arg_max(total, revision) AS final_total
  FROM revisions WHERE fecha BETWEEN DATE '2023-01-01' AND DATE '2026-06-01' GROUP BY fecha HAVING min(delivered_at) < TIMESTAMP '2026-08-01'
),
known AS (
  SELECT m.fecha, m.age, m.final_total, a.a, coalesce((
    SELECT arg_max(r.total, r.revision) FROM revisions r WHERE r.fecha = m.fecha AND r.delivered_at < m.fecha + to_months(CAST(a.a + 1 AS INTEGER))), 0.0) AS k
  FROM months m JOIN range(1, 1000) a(a) ON a.a <= m.age
),
growth AS (
  SELECT now.a, CASE WHEN sum(now.k) = 0 THEN 1.0 ELSE sum(later.k) / sum(now.k) END AS g
  FROM known now JOIN known later ON later.fecha = now.fecha AND later.a = now.a + 1 GROUP BY now.a
)
SELECT fecha, CAST(age AS INTEGER) AS age, k AS known, k * coalesce((SELECT product(g) FROM growth WHERE growth.a >= known.age), 1.0) AS estimate, final_total
FROM known WHERE a = age
