WITH sold AS (SELECT transporte, material FROM measured WHERE is_routine AND transporte IS NOT NULL)
SELECT transporte, material, count(*) AS bonus_lines, sum(units) AS bonus_units,
    sum(precio) AS bonus_value,
    transporte IN (SELECT transporte FROM sold) AS transport_has_routine
FROM measured ANTI JOIN sold USING (transporte, material)
WHERE transporte IS NOT NULL
GROUP BY transporte, material
