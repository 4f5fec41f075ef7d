WITH located AS (${located_events}),
busy AS (
    SELECT lat_cell, lon_cell, hour_start, count(*) AS events, max(magnitude) AS magnitude,
           hour_start - INTERVAL 1 HOUR IS DISTINCT FROM
               lag(hour_start) OVER (PARTITION BY lat_cell, lon_cell ORDER BY hour_start) AS starts
    FROM located GROUP BY lat_cell, lon_cell, hour_start HAVING count(*) >= 10
)
SELECT lat_cell, lon_cell, min(hour_start) AS start_hour, count(*) AS hours,
       sum(events)::BIGINT AS event_count, max(magnitude) AS max_magnitude,
       first(hour_start ORDER BY events DESC, hour_start) AS peak_hour, max(events) AS peak_events
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY lat_cell, lon_cell ORDER BY hour_start) AS episode
      FROM busy)
GROUP BY lat_cell, lon_cell, episode
