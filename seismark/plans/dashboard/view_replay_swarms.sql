WITH seen AS (
    SELECT view_id, min_events, magnitude, event_time, round(radius_km / 111, 3) AS grid,
           round((latitude / grid)::DECIMAL(24, 11))::BIGINT AS lat_cell,
           round((longitude / grid)::DECIMAL(24, 11))::BIGINT AS lon_cell
    FROM dashboard_views JOIN quakes ON event_time >= viewed_at - to_hours(swarm_hours)
    WHERE ingested_at IS NULL OR ingested_at <= viewed_at
)
SELECT view_id, lat_cell, lon_cell,
       round(lat_cell * grid, 3) AS latitude, round(lon_cell * grid, 3) AS longitude,
       count(*) AS event_count,
       round(max(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS max_magnitude,
       round(avg(magnitude)::DECIMAL(24, 11), 1)::DOUBLE AS avg_magnitude,
       (epoch_us(max(event_time)) - epoch_us(min(event_time)) + 30000000) // 60000000 AS duration_minutes
FROM seen
GROUP BY view_id, min_events, grid, lat_cell, lon_cell
HAVING count(*) >= min_events
