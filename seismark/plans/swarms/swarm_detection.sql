WITH located AS (${located_events})
SELECT lat_cell, lon_cell, (lat_cell * 0.45)::DOUBLE AS latitude, (lon_cell * 0.45)::DOUBLE AS longitude,
       count(*) AS event_count,
       round(max(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS max_magnitude,
       round(avg(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS avg_magnitude,
       (epoch_us(max(event_time)) - epoch_us(min(event_time)) + 30000000) // 60000000 AS duration_minutes,
       row_number() OVER (ORDER BY count(*) DESC, lat_cell, lon_cell) AS position
FROM located
WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY lat_cell, lon_cell
HAVING count(*) >= 10
