SELECT event_id, (row_number() OVER (ORDER BY event_time DESC, event_id))::INTEGER AS position,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_utc,
       magnitude, depth_km, place AS location, tsunami,
       printf('%.1f', magnitude) AS magnitude_label, printf('%.1f', depth_km) AS depth_label
FROM quakes
WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
QUALIFY position <= 100
