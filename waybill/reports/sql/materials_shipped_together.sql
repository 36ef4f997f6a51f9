WITH members AS (
    SELECT DISTINCT pais, transporte, material
    FROM measured
    WHERE is_routine AND transporte IS NOT NULL AND material <> ''
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY pais, material) AS support,
        count(DISTINCT transporte) OVER (PARTITION BY pais) AS baskets
    FROM members
)
SELECT pais, a.material AS material_a, b.material AS material_b, count(*) AS together,
    count(*) * any_value(a.baskets) / any_value(a.support * b.support) AS lift
FROM counted a JOIN counted b USING (pais, transporte)
WHERE a.material < b.material
GROUP BY pais, a.material, b.material
HAVING count(*) >= 5
