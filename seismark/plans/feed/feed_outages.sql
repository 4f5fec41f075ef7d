WITH polls AS (${judged_polls}),
placed AS (
    SELECT *, count(*) FILTER (poll_fault IS NULL) OVER in_run AS sound_so_far,
           lead(polled_at) OVER in_run AS next_polled_at
    FROM polls WINDOW in_run AS (PARTITION BY run_id ORDER BY poll_id)
)
SELECT min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id, run_id, count(*) AS failed_polls,
       first(polled_at ORDER BY poll_id) AS started_at, last(next_polled_at ORDER BY poll_id) AS recovered_at
FROM placed
WHERE poll_fault IS NOT NULL
GROUP BY run_id, sound_so_far
