SELECT fecha_proceso, count(*) AS row_count, count(DISTINCT pais) AS countries,
    bool_and(fecha IS NOT NULL) AS real_date
FROM loaded
GROUP BY fecha_proceso
