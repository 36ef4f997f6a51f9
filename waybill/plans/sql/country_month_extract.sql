SELECT * FROM processed WHERE pais = 'EC' AND fecha_proceso BETWEEN 20250201 AND 20250228
