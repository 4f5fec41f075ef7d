WITH messages AS (${decoded_messages})
SELECT msg_offset, event_id, sent_at
FROM (SELECT *, max(epoch_us(sent_at)) OVER (ORDER BY msg_offset) AS clock FROM messages WHERE valid)
QUALIFY coalesce(clock - lag(clock) OVER (PARTITION BY event_id ORDER BY msg_offset) > 86400000000, true)
