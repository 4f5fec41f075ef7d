WITH decoded AS (${decoded_messages}),
measured AS (
    SELECT max(epoch_us(event_time)) OVER (ORDER BY msg_offset) - epoch_us(event_time) AS lateness
    FROM decoded WHERE valid
)
SELECT allowance_minutes, count(lateness) AS messages,
       count(*) FILTER (lateness > allowance_minutes * 60000000::BIGINT) AS too_late,
       too_late / nullif(messages, 0) AS late_share
FROM (VALUES (1), (10), (60), (360), (1440), (10080)) AS allowances(allowance_minutes)
LEFT JOIN measured ON true
GROUP BY allowance_minutes
