WITH settings AS (
    SELECT radius_km::INTEGER AS radius_km, swarm_hours::INTEGER AS swarm_hours,
           round(radius_km / 111, 3) AS grid
    FROM range(10, 201, 10) AS radii(radius_km), range(1, 25) AS windows(swarm_hours)
),
cells AS (
    SELECT radius_km, swarm_hours, count(*) AS events
    FROM settings JOIN quakes ON event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - to_hours(swarm_hours)
    GROUP BY radius_km, swarm_hours, round((latitude / grid)::DECIMAL(24, 11))::BIGINT,
             round((longitude / grid)::DECIMAL(24, 11))::BIGINT
    HAVING count(*) >= 3
)
SELECT radius_km, swarm_hours, min_events::INTEGER AS min_events,
       count(*) FILTER (events >= min_events) AS swarm_count,
       coalesce(sum(events) FILTER (events >= min_events), 0)::BIGINT AS swarm_events
FROM settings LEFT JOIN cells USING (radius_km, swarm_hours), range(3, 31) AS thresholds(min_events)
GROUP BY ALL
