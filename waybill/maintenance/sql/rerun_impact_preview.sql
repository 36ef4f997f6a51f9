WITH counts AS (
    SELECT fecha_proceso, pais,
        count(*) FILTER (NOT is_resend) AS stored_rows, count(*) FILTER (is_resend) AS new_rows
    FROM processed_feeds
    WHERE fecha_proceso BETWEEN 20250201 AND 20250228 AND (NOT is_resend OR pais = 'EC')
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN pais = 'EC' AND new_rows = 0 THEN 'stale'
        WHEN pais = 'EC' AND stored_rows = 0 THEN 'added'
        WHEN pais = 'EC' THEN 'replaced'
        WHEN sum(new_rows) OVER (PARTITION BY fecha_proceso) > 0 THEN 'lost'
        ELSE 'kept'
    END AS effect
FROM counts
