WITH RECURSIVE located AS (${located_events}),
blocks AS (
    SELECT *, row_number() OVER (ORDER BY hour_start, lat_cell, lon_cell) AS block
    FROM (SELECT hour_start, lat_cell, (lon_cell % 800 + 800) % 800 AS lon_cell,
                 count(*) AS events, max(magnitude) AS magnitude
          FROM located GROUP BY 1, 2, 3 HAVING count(*) >= 3)
),
touches AS MATERIALIZED (
    SELECT one.block AS a, other.block AS b
    FROM blocks AS one, blocks AS other
    WHERE other.hour_start BETWEEN one.hour_start - INTERVAL 1 HOUR AND one.hour_start + INTERVAL 1 HOUR
      AND abs(one.lat_cell - other.lat_cell) <= 1 AND abs(one.lon_cell - other.lon_cell) IN (0, 1, 799)
),
reached(origin, block) AS (
    SELECT a, a FROM touches GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN touches ON a = block
)
SELECT min(hour_start) AS first_hour, arg_min(lat_cell, block) AS lat_cell,
       arg_min(lon_cell, block) AS lon_cell, max(hour_start) AS last_hour, count(*) AS blocks,
       count(DISTINCT (lat_cell, lon_cell)) AS cells, sum(events)::BIGINT AS event_count,
       max(magnitude) AS max_magnitude
FROM blocks JOIN (SELECT block, min(origin) AS swarm FROM reached GROUP BY block) USING (block)
GROUP BY swarm
HAVING sum(events) >= 10
