SELECT lag(msg_offset) OVER in_order + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
       lag(sent_at) OVER in_order AS sent_before, sent_at AS sent_after
FROM quake_messages
WINDOW in_order AS (ORDER BY msg_offset)
QUALIFY missing > 0
