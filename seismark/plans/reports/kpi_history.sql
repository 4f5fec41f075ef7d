WITH located AS (${located_events}),
clocks AS (SELECT TIMESTAMPTZ '2024-01-31 00:00:00+00' - to_hours(back) AS as_of FROM range(720) AS hours(back)),
swarms AS (
    SELECT hour_start + INTERVAL 1 HOUR AS as_of FROM located
    GROUP BY hour_start, lat_cell, lon_cell HAVING count(*) >= 10
)
SELECT as_of, count(event_id) AS total_events, max(magnitude) AS strongest,
       avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km,
       (SELECT count(*) FROM swarms WHERE swarms.as_of = clocks.as_of) AS active_swarms
FROM clocks LEFT JOIN quakes ON event_time >= as_of - INTERVAL 24 HOUR AND event_time < as_of
GROUP BY as_of
