WITH messages AS (${decoded_messages})
SELECT event_id, magnitude::DOUBLE AS magnitude, place, event_time, latitude::DOUBLE AS latitude,
       longitude::DOUBLE AS longitude, depth_km::DOUBLE AS depth_km, alert, tsunami, sig, mag_type, title
FROM messages
WHERE valid
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY event_id)
