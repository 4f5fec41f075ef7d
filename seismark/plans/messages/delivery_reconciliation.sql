WITH features AS (${polled_features}),
decoded AS (${decoded_messages}),
listed AS (SELECT event_id, count(DISTINCT poll_id) AS times_listed FROM features GROUP BY event_id),
sent AS (SELECT event_id, count(*) AS times_sent, bool_or(valid) AS any_valid FROM decoded GROUP BY event_id)
SELECT event_id, coalesce(times_listed, 0) AS polls, coalesce(times_sent, 0) AS messages,
       CASE WHEN times_sent IS NULL THEN 'unpublished' WHEN any_valid THEN 'pending' ELSE 'rejected' END AS stage
FROM listed FULL JOIN sent USING (event_id)
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM quakes)
