-- The events of all swarm episodes, each with the start of its episode.
WITH located AS (${located_events}),
busy AS (
    SELECT lat_cell, lon_cell, hour_start,
           epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY hour_start) AS run
    FROM located GROUP BY lat_cell, lon_cell, hour_start HAVING count(*) >= 10
)
SELECT *, min(hour_start) OVER (PARTITION BY lat_cell, lon_cell, run) AS start_hour
FROM located JOIN busy USING (lat_cell, lon_cell, hour_start)
