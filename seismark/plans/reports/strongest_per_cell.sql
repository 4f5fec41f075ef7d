WITH located AS (${located_events})
SELECT lat_cell, lon_cell,
       (row_number() OVER (PARTITION BY lat_cell, lon_cell
                           ORDER BY magnitude DESC, event_time, event_id))::INTEGER AS position,
       event_id, magnitude, event_time, title, count(*) OVER (PARTITION BY lat_cell, lon_cell) AS cell_events
FROM located
QUALIFY position <= 3
