WITH features AS (${polled_features}),
counted AS (
    SELECT poll_id, count(*) AS listed, count(DISTINCT event_id) FILTER (poll_id = first_poll) AS new_ids
    FROM (SELECT *, min(poll_id) OVER (PARTITION BY event_id) AS first_poll FROM features WHERE fault IS NULL)
    GROUP BY poll_id
)
SELECT poll_id, polled_at, coalesce(counted.listed, 0) AS listed, coalesce(counted.new_ids, 0) AS new_ids,
       coalesce(sum(counted.new_ids) OVER (ORDER BY poll_id), 0)::BIGINT AS seen_ids
FROM feed_polls LEFT JOIN counted USING (poll_id)
