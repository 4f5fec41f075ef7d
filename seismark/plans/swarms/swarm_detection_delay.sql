WITH located AS (${located_events})
SELECT lat_cell, lon_cell, hour_start, count(*) AS event_count,
       list_sort(list(event_time))[10] AS reached_at,
       list_sort(list(coalesce(ingested_at, event_time)))[10] AS visible_at,
       count(*) FILTER (coalesce(ingested_at, event_time) <= hour_start + INTERVAL 1 HOUR) AS on_time_events,
       on_time_events < 10 AS missed
FROM located
GROUP BY lat_cell, lon_cell, hour_start
HAVING count(*) >= 10
