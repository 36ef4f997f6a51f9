WITH RECURSIVE kept AS (
    SELECT vec_id, label, embedding, len(embedding) // 8 AS width
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
components AS (
    SELECT vec_id, place // width AS part, place, floor(4096 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place, unnest(embedding) AS x FROM kept)
),
seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept QUALIFY entry < 16
),
books AS (
    SELECT 0 AS moves, entry, place, x AS y FROM components JOIN seeds USING (vec_id)
    UNION ALL
    SELECT moves + 1, entry, place, coalesce(mean, y)
    FROM books LEFT JOIN (
        SELECT entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN (
            SELECT vec_id, part, entry
            FROM components JOIN books USING (place)
            GROUP BY vec_id, part, entry
            QUALIFY row_number() OVER (
                PARTITION BY vec_id, part ORDER BY sum((x - y) * (x - y)), entry
            ) = 1
        ) USING (vec_id, part)
        GROUP BY entry, place
    ) USING (entry, place)
    WHERE moves < 6
),
final AS (SELECT * FROM books WHERE moves = 6),
nearest AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM components JOIN final USING (place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM nearest
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, place))
        FROM final JOIN (SELECT DISTINCT part, place FROM components) USING (place)
    ) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
