SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    precio / cantidad AS unit_price, median(precio / cantidad) OVER kind AS median_price
FROM measured
WHERE is_routine AND precio > 0
WINDOW kind AS (PARTITION BY pais, material, unidad)
QUALIFY count(*) OVER kind >= 10
    AND (unit_price > 5 * median_price OR unit_price < median_price / 5)
