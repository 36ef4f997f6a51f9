WITH delays AS (
    SELECT pais, (make_timestamp(epoch_us(recibido_en))::DATE - fecha)::INTEGER AS delay_days
    FROM loaded
    WHERE delay_days IS NOT NULL
)
SELECT pais, delay_days, count(*) AS row_count, any_value(share) AS arrived_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY pais ORDER BY delay_days) AS share FROM delays)
GROUP BY pais, delay_days
