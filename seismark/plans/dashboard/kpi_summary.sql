WITH located AS (${located_events}),
swarms AS (
    SELECT 1 FROM located WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR
    GROUP BY lat_cell, lon_cell HAVING count(*) >= 10
)
SELECT window_hours, count(event_id) AS total_events, max(magnitude) AS strongest,
       avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km,
       (SELECT count(*) FROM swarms) AS active_swarms,
       format('{:,}', total_events) AS total_label,
       printf('M %.1f', strongest) AS strongest_label,
       printf('M %.2f', avg_magnitude) AS avg_magnitude_label,
       printf('%.1f km', avg_depth_km) AS avg_depth_label
FROM (VALUES (1), (6), (24), (168)) AS windows(window_hours)
LEFT JOIN quakes ON event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - to_hours(window_hours)
GROUP BY window_hours
