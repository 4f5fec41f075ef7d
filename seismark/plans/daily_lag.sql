-- Exact daily percentiles of a subquery "timed" with the columns event_time and until.
SELECT event_date, count(*) AS event_count,
       min(seconds) FILTER (100 * covered >= 50 * total) AS p50_seconds,
       min(seconds) FILTER (100 * covered >= 95 * total) AS p95_seconds,
       min(seconds) FILTER (100 * covered >= 99 * total) AS p99_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (seconds > 3600) AS over_one_hour
FROM (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
           (epoch_us(until) - epoch_us(event_time)) / 1000000 AS seconds,
           count(*) OVER (PARTITION BY event_date ORDER BY seconds) AS covered,
           count(*) OVER (PARTITION BY event_date) AS total
    FROM timed
)
GROUP BY event_date
