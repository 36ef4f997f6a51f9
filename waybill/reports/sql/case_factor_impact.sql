WITH delivered AS (
    SELECT pais, material,
        coalesce(sum(cantidad) FILTER (unidad = 'CS'), 0) AS cases,
        coalesce(sum(cantidad) FILTER (unidad = 'ST'), 0) AS singles
    FROM measured
    GROUP BY ALL
)
SELECT pais, material,
    CASE WHEN unidades_por_caja > 0 THEN unidades_por_caja ELSE 20 END AS factor,
    coalesce(unidades_por_caja > 0, false) AS from_catalog,
    cases, singles, cases * 20 + singles AS flat_units, cases * factor + singles AS catalog_units
FROM delivered LEFT JOIN materiales USING (material)
