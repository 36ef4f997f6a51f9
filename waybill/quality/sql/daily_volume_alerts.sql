WITH calendar AS (
    SELECT pais, DATE '2025-01-01' + unnest(range(181))::INTEGER AS fecha
    FROM (SELECT DISTINCT pais FROM measured WHERE fecha IS NOT NULL)
),
daily AS (
    SELECT pais, fecha, coalesce(sum(units), 0) AS units
    FROM calendar LEFT JOIN measured USING (pais, fecha)
    GROUP BY pais, fecha
),
compared AS (
    SELECT *, median(units) OVER (
        PARTITION BY pais, dayofweek(fecha) ORDER BY fecha ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM daily
)
SELECT *,
    CASE WHEN units > 2 * baseline THEN 'high' WHEN units < baseline / 2 THEN 'low' END AS alert
FROM compared
WHERE fecha >= DATE '2025-01-29' AND baseline > 0 AND alert IS NOT NULL
