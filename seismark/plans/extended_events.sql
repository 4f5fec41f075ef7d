-- The stored events, and each other id's first valid message.
SELECT event_id, magnitude, event_time, latitude, longitude, depth_km, false AS is_new FROM quakes
UNION ALL
SELECT event_id, magnitude::DOUBLE, event_time, latitude::DOUBLE, longitude::DOUBLE, depth_km::DOUBLE, true
FROM messages ANTI JOIN quakes USING (event_id)
WHERE valid
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY event_id)
