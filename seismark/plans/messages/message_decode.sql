WITH messages AS (${decoded_messages})
SELECT msg_offset, event_id, magnitude, place, event_time, latitude, longitude, depth_km,
       alert, tsunami, sig, mag_type, title
FROM messages
WHERE event_id IS NOT NULL AND magnitude IS NOT NULL
