WITH monthly AS (
    SELECT pais, material, month_key, sum(units) AS units, sum(precio) / sum(units) AS unit_price
    FROM measured
    WHERE is_routine AND precio > 0
    GROUP BY ALL
)
SELECT this.*, previous.unit_price AS previous_price,
    this.unit_price / previous.unit_price AS price_ratio
FROM monthly this
LEFT JOIN monthly previous ON this.pais = previous.pais AND this.material = previous.material
    AND this.month_key = previous.month_key + 1
