SELECT window_hours, count(event_id) AS total_events, max(magnitude) AS strongest,
       avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km
FROM (VALUES (1), (6), (24), (168)) AS windows(window_hours)
LEFT JOIN quakes ON event_time >= TIMESTAMPTZ '2024-01-30 23:40:00+00' - to_hours(window_hours)
GROUP BY window_hours
