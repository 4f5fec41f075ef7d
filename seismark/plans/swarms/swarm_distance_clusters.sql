WITH RECURSIVE points AS (
    SELECT *, epoch_us(event_time) AS t, row_number() OVER (ORDER BY event_time, event_id) AS point
    FROM quakes WHERE abs(latitude) <= 90
),
links AS MATERIALIZED (
    SELECT one.point AS a, other.point AS b
    FROM points AS one, points AS other
    WHERE other.t BETWEEN one.t - 3600000000 AND one.t + 3600000000
      AND 2 * 6371 * asin(sqrt(least(1,
          sin(radians(one.latitude - other.latitude) / 2) ** 2
          + cos(radians(one.latitude)) * cos(radians(other.latitude))
          * sin(radians(one.longitude - other.longitude) / 2) ** 2))) <= 50
),
reached(origin, point) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = point
)
SELECT min(event_id) AS cluster_id, count(*) AS event_count, min(event_time) AS first_time,
       max(event_time) AS last_time, max(magnitude) AS max_magnitude, avg(magnitude) AS avg_magnitude
FROM points JOIN (SELECT point, min(origin) AS cluster FROM reached GROUP BY point) USING (point)
GROUP BY cluster
HAVING count(*) >= 10
