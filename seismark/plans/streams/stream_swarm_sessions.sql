WITH located AS (${located_events}),
gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
                  OVER (PARTITION BY lat_cell, lon_cell ORDER BY event_time) AS gap
    FROM located
)
SELECT lat_cell, lon_cell, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS event_count, max(magnitude) AS max_magnitude, avg(magnitude) AS avg_magnitude
FROM (SELECT *, count(*) FILTER (gap > 3600000000)
                    OVER (PARTITION BY lat_cell, lon_cell ORDER BY event_time) AS session
      FROM gaps)
GROUP BY lat_cell, lon_cell, session
HAVING count(*) >= 10
