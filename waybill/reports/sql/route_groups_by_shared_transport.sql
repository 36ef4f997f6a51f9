WITH RECURSIVE trips AS (SELECT DISTINCT transporte, ruta FROM measured WHERE ruta IS NOT NULL),
links AS (
    SELECT DISTINCT one.ruta, other.ruta AS neighbour
    FROM trips one JOIN trips other USING (transporte)
),
reachable(ruta, reached) AS (
    SELECT DISTINCT ruta, ruta FROM trips
    UNION
    SELECT reachable.ruta, neighbour FROM reachable JOIN links ON reached = links.ruta
),
volumes AS (SELECT ruta AS reached, sum(units) AS units FROM measured GROUP BY ruta)
SELECT ruta, min(reached) AS group_id, count(*) AS group_routes, sum(units) AS group_units
FROM reachable JOIN volumes USING (reached)
GROUP BY ruta
