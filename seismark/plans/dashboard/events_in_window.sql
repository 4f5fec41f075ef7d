SELECT event_id, row_number() OVER (ORDER BY event_time DESC, event_id) AS position,
       magnitude, place, event_time, latitude, longitude, depth_km, tsunami, title
FROM quakes
WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
