WITH features AS (${polled_features}),
published AS (
    SELECT * FROM features WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id, feature_index) = 1
),
stored AS (
    SELECT magnitude::FLOAT::DOUBLE AS magnitude, make_timestamp(millis * 1000) AS event_time,
           round((latitude::FLOAT::DOUBLE / 0.45::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lat_cell,
           round((longitude::FLOAT::DOUBLE / 0.45::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lon_cell
    FROM published WHERE magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT lat_cell, lon_cell, (lat_cell * 0.45)::DOUBLE AS latitude, (lon_cell * 0.45)::DOUBLE AS longitude,
       count(*) AS event_count,
       round(max(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS max_magnitude,
       round(avg(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS avg_magnitude,
       (epoch_us(max(event_time)) - epoch_us(min(event_time)) + 30000000) // 60000000 AS duration_minutes
FROM stored
WHERE event_time >= TIMESTAMP '2024-01-30 00:00:00'
GROUP BY lat_cell, lon_cell
HAVING count(*) >= 3
