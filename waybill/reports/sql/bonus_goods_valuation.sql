WITH day_prices AS (
    SELECT pais, material, fecha_proceso, sum(precio) / sum(units) AS price
    FROM measured
    WHERE is_routine AND precio > 0
    GROUP BY ALL
)
SELECT pais, material, month_key,
    sum(units) AS bonus_units,
    coalesce(sum(units) FILTER (price IS NULL), 0) AS unpriced_units,
    sum(precio) AS recorded_value,
    coalesce(sum(units * price), 0) AS value_at_routine_price
FROM (SELECT * FROM measured WHERE is_bonus)
ASOF LEFT JOIN day_prices USING (pais, material, fecha_proceso)
GROUP BY ALL
