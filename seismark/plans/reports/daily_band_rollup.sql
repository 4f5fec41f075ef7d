WITH banded AS (
    SELECT *, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
           CASE WHEN magnitude >= 7 THEN 'purple' WHEN magnitude >= 6 THEN 'red' WHEN magnitude >= 5 THEN 'orange'
                WHEN magnitude >= 4 THEN 'yellow' ELSE 'green' END AS colour
    FROM quakes
)
SELECT coalesce(day, 'all') AS event_day, coalesce(colour, 'all') AS band, count(*) AS total_events,
       max(magnitude) AS strongest, avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km,
       count(*) FILTER (tsunami) AS tsunami_events
FROM banded
GROUP BY CUBE (day, colour)
