WITH messages AS (${decoded_messages}),
staged AS (${judged_rows})
SELECT event_id, source, magnitude, event_time, latitude, longitude
FROM (
    SELECT event_id, 'stored' AS source, magnitude, event_time, latitude, longitude, [0] AS turn FROM quakes
    UNION ALL
    SELECT event_id, 'messages', magnitude::DOUBLE, event_time, latitude::DOUBLE, longitude::DOUBLE, [1, msg_offset]
    FROM messages WHERE valid
    UNION ALL
    SELECT event_id, 'staged', magnitude, event_time, latitude, longitude, [2, batch_id, row_id]
    FROM staged WHERE verdict = 'valid'
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY turn) = 1
