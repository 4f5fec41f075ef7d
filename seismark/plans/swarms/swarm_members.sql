WITH located AS (${located_events})
SELECT event_id, lat_cell, lon_cell, magnitude, event_time,
       count(*) OVER (PARTITION BY lat_cell, lon_cell) AS swarm_events,
       row_number() OVER in_sequence AS sequence_no,
       epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_sequence AS micros_since_previous,
       row_number() OVER (PARTITION BY lat_cell, lon_cell
                          ORDER BY magnitude DESC, event_time, event_id) = 1 AS is_strongest
FROM located
WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR
WINDOW in_sequence AS (PARTITION BY lat_cell, lon_cell ORDER BY event_time, event_id)
QUALIFY swarm_events >= 10
