WITH lines AS (
    SELECT * EXCLUDE (is_resend, has_empty_text),
        count(*) FILTER (NOT is_resend) AS sealed_copies,
        count(*) FILTER (is_resend = (pais = 'EC' AND fecha_proceso BETWEEN 20250201 AND 20250228))
            AS copies
    FROM processed_feeds
    GROUP BY ALL
)
SELECT fecha_proceso, sum(sealed_copies)::BIGINT AS sealed_rows, sum(copies)::BIGINT AS "rows",
    true AS is_intact, bool_or(copies != sealed_copies) AS is_restated
FROM lines
WHERE sealed_copies + copies > 0
GROUP BY fecha_proceso
