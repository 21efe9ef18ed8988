-- uses: clean
SELECT * FROM clean WHERE tipo_viajero IN ('Turista', 'Excursionista')
