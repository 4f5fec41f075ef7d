WITH messages AS (${decoded_messages})
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS total_events, max(magnitude)::DOUBLE AS strongest,
       avg(magnitude::DOUBLE) AS avg_magnitude, avg(depth_km::DOUBLE) AS avg_depth_km
FROM (SELECT * FROM messages WHERE valid QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY event_id))
GROUP BY ALL
