WITH hourly AS (
    SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS sent_messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS sent_bytes
    FROM (SELECT DISTINCT * FROM quake_messages) GROUP BY 1
),
hours AS (SELECT DISTINCT hour_start + to_hours(age) AS hour_start FROM hourly, range(24) AS ages(age))
SELECT hour_start, coalesce(sent_messages, 0) AS sent_messages, coalesce(sent_bytes, 0) AS sent_bytes,
       (sum(hourly.sent_messages) OVER kept)::BIGINT AS held_messages,
       (sum(hourly.sent_bytes) OVER kept)::BIGINT AS held_bytes
FROM hours LEFT JOIN hourly USING (hour_start)
WINDOW kept AS (ORDER BY epoch(hour_start) RANGE BETWEEN 23 * 3600 PRECEDING AND CURRENT ROW)
