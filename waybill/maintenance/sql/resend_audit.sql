WITH revisions AS (
    SELECT pais, fecha_proceso, revision, min(recibido_en) AS recibido_en,
        count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows
    FROM judged_feeds
    WHERE is_resend AND in_period AND pais IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    CASE
        WHEN this.valid_rows = 0 THEN 'unusable'
        WHEN bool_or(higher.valid_rows > 0) THEN 'superseded'
        ELSE 'current'
    END AS status,
    coalesce(bool_or(higher.recibido_en < this.recibido_en), false) AS out_of_order
FROM revisions this
LEFT JOIN revisions higher ON this.pais = higher.pais
    AND this.fecha_proceso = higher.fecha_proceso AND this.revision < higher.revision
GROUP BY this.pais, this.fecha_proceso, this.revision, this.recibido_en, this.row_count,
    this.valid_rows
