WITH messages AS (${decoded_messages}),
ranked AS (
    SELECT *, (least(greatest(floor(magnitude), 3), 7) - 2)::INTEGER AS rank,
           ['green', 'yellow', 'orange', 'red', 'purple'] AS bands
    FROM messages WHERE valid
)
SELECT event_id, bands[rank] AS band, msg_offset, sent_at, magnitude::DOUBLE AS magnitude,
       bands[highest_before] AS previous_band
FROM (SELECT *, max(rank) OVER (PARTITION BY event_id ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest_before
      FROM ranked)
WHERE rank >= 3 AND rank > coalesce(highest_before, 0)
