SELECT event_id, row_number() OVER (ORDER BY magnitude DESC, event_time DESC, event_id) AS position,
       magnitude, event_time, place
FROM quakes
WHERE magnitude >= 5
