WITH members AS (${episode_events}),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY lat_cell, lon_cell, start_hour) AS event_count,
           magnitude::DECIMAL(24, 11)::DECIMAL(18, 4)
               - lead(magnitude::DECIMAL(24, 11)::DECIMAL(18, 4)) OVER by_strength AS ahead
    FROM members
    WINDOW by_strength AS (PARTITION BY lat_cell, lon_cell, start_hour ORDER BY magnitude DESC, event_time, event_id)
    QUALIFY row_number() OVER by_strength = 1
)
SELECT lat_cell, lon_cell, start_hour, event_count, event_id AS strongest_id, magnitude AS max_magnitude,
       ahead::DOUBLE AS "lead",
       CASE WHEN ahead < 0.5 THEN 'swarm' WHEN hour_start = start_hour THEN 'aftershocks' ELSE 'foreshocks' END AS kind
FROM ranked
