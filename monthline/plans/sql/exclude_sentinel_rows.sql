-- uses: clean
SELECT * FROM clean
WHERE NOT coalesce(pais = 'Cruceristas', false)
  AND NOT coalesce(region_dos = 'Cruceristas', false)
  AND NOT coalesce(region = '0', false)
