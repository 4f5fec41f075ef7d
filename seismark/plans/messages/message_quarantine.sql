WITH messages AS (${decoded_messages})
SELECT msg_offset, sent_at, event_id,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN event_id IS NULL THEN 'no_id'
            WHEN magnitude IS NULL THEN 'no_magnitude' WHEN event_time IS NULL THEN 'no_time'
            WHEN latitude IS NULL THEN 'no_latitude' ELSE 'no_longitude' END AS reason,
       if(event_id IS NULL OR magnitude IS NULL, 'dropped', 'quarantined') AS action
FROM messages
WHERE NOT valid
