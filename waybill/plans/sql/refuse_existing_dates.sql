SELECT fecha_proceso,
    count(*) FILTER (NOT is_resend) AS stored_rows,
    count(*) FILTER (is_resend) AS offered_rows,
    stored_rows > 0 AND offered_rows > 0 AS conflict
FROM processed_feeds
WHERE CASE WHEN is_resend THEN fecha_proceso BETWEEN 20250301 AND 20250430
    ELSE fecha_proceso <= 20250331 END
GROUP BY fecha_proceso
