WITH placed AS (
    SELECT event_id, magnitude, level::INTEGER AS level,
           least(floor((longitude + 180) / 360 * 2 ** level), 2 ** level - 1)::INTEGER AS tile_x,
           least(floor((latitude + 90) / 180 * 2 ** level), 2 ** level - 1)::INTEGER AS tile_y
    FROM quakes, range(17) AS levels(level)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
small_enough AS (
    SELECT * FROM placed QUALIFY count(*) OVER (PARTITION BY level, tile_x, tile_y) <= 200 OR level = 16
)
SELECT level, tile_x, tile_y, count(*) AS event_count, max(magnitude) AS max_magnitude
FROM (SELECT * FROM small_enough QUALIFY level = min(level) OVER (PARTITION BY event_id))
GROUP BY ALL
