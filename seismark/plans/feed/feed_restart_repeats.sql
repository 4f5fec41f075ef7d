WITH features AS (${polled_features}),
counted AS (
    SELECT run_id, count(DISTINCT event_id) AS published,
           count(DISTINCT event_id) FILTER (run_id <> first_run) AS repeated
    FROM (SELECT *, arg_min(run_id, poll_id) OVER (PARTITION BY event_id) AS first_run
          FROM features WHERE fault IS NULL)
    GROUP BY run_id
)
SELECT run_id, count(*) AS polls, min(polled_at) AS started_at, max(polled_at) AS ended_at,
       coalesce(max(counted.published), 0) AS published, coalesce(max(counted.repeated), 0) AS repeated
FROM feed_polls LEFT JOIN counted USING (run_id)
GROUP BY run_id
