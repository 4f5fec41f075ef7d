WITH located AS (${located_events}),
clocks AS (
    SELECT TIMESTAMPTZ '2024-01-31 00:00:00+00' + to_minutes(minutes) AS as_of
    FROM unnest([0, 30, 60, 360, 1440, 1500]) AS ticks(minutes)
),
swarms AS (
    SELECT as_of FROM clocks JOIN located ON event_time >= as_of - INTERVAL 1 HOUR
    GROUP BY as_of, lat_cell, lon_cell HAVING count(*) >= 10
)
SELECT as_of, count(event_id) AS total_events, max(magnitude) AS strongest,
       avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km,
       (SELECT count(*) FROM swarms WHERE swarms.as_of = clocks.as_of) AS active_swarms
FROM clocks LEFT JOIN quakes ON event_time >= as_of - INTERVAL 24 HOUR
GROUP BY as_of
