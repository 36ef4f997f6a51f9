WITH contents AS (
    SELECT archivo_id, count(*) AS line_count, list(texto ORDER BY num_linea) AS content
    FROM lineas_csv
    GROUP BY archivo_id
)
SELECT archivo_id,
    first_value(archivo_id) OVER (same ORDER BY recibido_en, archivo_id) AS original_id,
    line_count,
    count(*) OVER same AS copies
FROM archivos JOIN contents USING (archivo_id)
WINDOW same AS (PARTITION BY cabecera, content)
QUALIFY archivo_id <> original_id
