WITH spellings AS (
    SELECT column_name, raw_value, upper(trim(raw_value, ' ')) AS cleaned_value,
        count(*) AS row_count
    FROM entregas UNPIVOT (raw_value FOR column_name IN (pais, tipo_entrega, unidad))
    GROUP BY ALL
)
SELECT column_name, raw_value, cleaned_value,
    CASE
        WHEN column_name = 'unidad' AND cleaned_value NOT IN ('CS', 'ST') THEN 'rejected'
        WHEN column_name = 'tipo_entrega' AND cleaned_value NOT IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')
            THEN 'rejected'
        WHEN cleaned_value <> raw_value THEN 'repaired'
        ELSE 'clean'
    END AS status,
    row_count,
    row_count / sum(row_count) OVER (PARTITION BY column_name) AS share
FROM spellings
