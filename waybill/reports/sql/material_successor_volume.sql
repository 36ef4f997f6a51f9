WITH RECURSIVE delivered AS (SELECT material, sum(units) AS units FROM measured GROUP BY material),
successors AS (
    SELECT material AS code, sustituido_por FROM materiales WHERE sustituido_por IS NOT NULL
),
walks(material, code, visited) AS (
    SELECT material, material, [material] FROM delivered
    UNION ALL
    SELECT material, sustituido_por, list_append(visited, sustituido_por)
    FROM walks JOIN successors USING (code)
    WHERE NOT list_contains(visited, sustituido_por)
),
ends AS (SELECT * FROM walks ANTI JOIN successors USING (code))
SELECT material, units, code AS current_material, (len(visited) - 1)::INTEGER AS hops,
    CASE WHEN code IS NOT NULL THEN sum(units) OVER (PARTITION BY code) END AS current_units
FROM delivered LEFT JOIN ends USING (material)
