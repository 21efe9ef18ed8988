-- uses: clean
SELECT count(*) AS n_rows, count(*) - count(viajero) AS n_missing,
       min(viajero) AS min_value, max(viajero) AS max_value,
       count(*) FILTER (WHERE viajero = 0) AS n_zero,
       count(*) FILTER (WHERE viajero < 0) AS n_negative,
       count(*) FILTER (WHERE viajero <> floor(viajero)) AS n_fractional,
       CASE WHEN count(viajero) > 0
            THEN CAST(count(*) FILTER (WHERE viajero <> floor(viajero)) AS DOUBLE) / count(viajero) END AS share_fractional
FROM clean
