WITH located AS (${located_events}),
counted AS (
    SELECT event_id, lat_cell, lon_cell, event_time,
           count(*) OVER last_hour AS trailing_count, max(magnitude) OVER last_hour AS trailing_max
    FROM located
    WINDOW last_hour AS (PARTITION BY lat_cell, lon_cell ORDER BY epoch_us(event_time)
                         RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
)
SELECT * FROM counted
QUALIFY trailing_count >= 10
    AND lag(trailing_count, 1, 0) OVER (PARTITION BY lat_cell, lon_cell ORDER BY event_time, event_id) < 10
