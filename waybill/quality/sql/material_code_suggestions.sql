WITH unlisted AS (
    SELECT material, count(*) AS row_count,
        ltrim(upper(regexp_replace(material, '[ \t\r\n\xa0]', '', 'g')), '0') AS form
    FROM loaded ANTI JOIN materiales USING (material)
    GROUP BY material
),
catalog AS (
    SELECT material AS code,
        ltrim(upper(regexp_replace(material, '[ \t\r\n\xa0]', '', 'g')), '0') AS listed
    FROM materiales
),
best AS (
    SELECT material, code, CASE WHEN form = listed THEN 'spelling' ELSE 'suffix' END AS match
    FROM unlisted JOIN catalog ON listed IN (form, regexp_replace(form, '[A-Z]$', ''))
    WHERE listed <> ''
    QUALIFY match = min(match) OVER (PARTITION BY material)
        AND count(*) OVER (PARTITION BY material, match) = 1
)
SELECT material, row_count, code AS suggestion, match FROM unlisted LEFT JOIN best USING (material)
