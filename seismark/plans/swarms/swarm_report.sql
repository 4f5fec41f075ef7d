WITH located AS (
    SELECT *, round((latitude / 1.802::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lat_cell,
              round((longitude / 1.802::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lon_cell
    FROM quakes WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 6 HOUR
)
SELECT lat_cell, lon_cell, (lat_cell * 1.802)::DOUBLE AS lat, (lon_cell * 1.802)::DOUBLE AS lon,
       count(*) AS events,
       round(max(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS max_m,
       round(avg(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS avg_m,
       (epoch_us(max(event_time)) - epoch_us(min(event_time)) + 30000000) // 60000000 AS duration_min,
       200000::BIGINT AS swarm_radius,
       row_number() OVER (ORDER BY count(*) DESC, lat_cell, lon_cell) AS position
FROM located
GROUP BY lat_cell, lon_cell
HAVING count(*) >= 3
