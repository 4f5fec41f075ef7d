WITH located AS (${located_events}),
swarms AS (
    SELECT 1 FROM located WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR
    GROUP BY lat_cell, lon_cell HAVING count(*) >= 10
)
SELECT if(count(*) > 0, 'ready', 'empty') AS state, count(*) AS total_events, max(magnitude) AS strongest,
       avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km,
       (SELECT count(*) FROM swarms) AS active_swarms, count(*) AS marker_rows,
       count(*) AS histogram_total, least(count(*), 100) AS recent_rows, '00:00' AS updated_label
FROM quakes
WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
