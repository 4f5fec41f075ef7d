WITH located AS (${located_events})
SELECT to_timestamp((floor(epoch(event_time) / 900) - back) * 900) AS window_start, lat_cell, lon_cell,
       count(*) AS event_count,
       round(max(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS max_magnitude,
       round(avg(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS avg_magnitude,
       (epoch_us(max(event_time)) - epoch_us(min(event_time)) + 30000000) // 60000000 AS duration_minutes
FROM located, range(4) AS quarters(back)
GROUP BY 1, 2, 3
HAVING count(*) >= 10
