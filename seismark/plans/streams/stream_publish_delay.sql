WITH features AS (${polled_features}),
messages AS (${decoded_messages}),
listings AS (
    SELECT event_id, min(poll_id) AS poll_id, arg_min(polled_at, poll_id) AS polled_at
    FROM features WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT listings.event_id, poll_id, polled_at, min(msg_offset) AS msg_offset,
       arg_min(epoch_us(sent_at) - epoch_us(polled_at), msg_offset) AS delay_micros
FROM listings
LEFT JOIN messages
  ON messages.event_id = listings.event_id AND abs(epoch_us(sent_at) - epoch_us(polled_at)) <= 600000000
GROUP BY ALL
