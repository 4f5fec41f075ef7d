SELECT event_id, event_time, (event_time AT TIME ZONE 'UTC')::DATE AS event_date, magnitude, place, ingested_at
FROM quakes
WHERE event_time >= TIMESTAMPTZ '2024-01-10 06:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-17 18:00:00+00'
