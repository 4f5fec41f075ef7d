WITH sized AS (
    SELECT floor(latitude / 10)::BIGINT AS lat_box, floor(longitude / 10)::BIGINT AS lon_box,
           (event_time AT TIME ZONE 'UTC')::DATE AS event_date, magnitude,
           10 ** (1.5 * least(magnitude, 10) + 9.1) AS size
    FROM quakes
)
SELECT lat_box, lon_box, event_date, count(*) AS event_count,
       count(*) FILTER (magnitude > 10) AS clamped_events, sum(size) AS moment,
       max(size) / nullif(moment, 0) AS strongest_share, (log10(nullif(moment, 0)) - 9.1) / 1.5 AS equivalent_magnitude,
       sum(sum(size)) OVER (PARTITION BY lat_box, lon_box ORDER BY event_date) AS moment_so_far
FROM sized
GROUP BY lat_box, lon_box, event_date
