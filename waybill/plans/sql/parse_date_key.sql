SELECT pais, transporte, material, fecha_proceso,
    CASE WHEN fecha_proceso BETWEEN 10000000 AND 99999999
        THEN try_strptime(fecha_proceso::VARCHAR, '%Y%m%d')::DATE END AS fecha
FROM entregas
