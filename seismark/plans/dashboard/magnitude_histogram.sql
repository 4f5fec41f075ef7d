WITH measured AS (
    SELECT (magnitude::DECIMAL(24, 11)::DECIMAL(20, 4) * 10000)::BIGINT AS units
    FROM quakes WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 168 HOUR
),
chosen AS (
    SELECT min(step * (10 ** power)::BIGINT) AS width
    FROM (VALUES (1), (2), (5)) AS steps(step), range(2, 15) AS powers(power),
         (SELECT min(units) AS low, max(units) AS high FROM measured)
    WHERE floor(high / (step * 10 ** power)) - floor(low / (step * 10 ** power)) + 1 <= 28
)
SELECT floor(units / width)::BIGINT AS bin_index, bin_index * width / 10000 AS bin_start,
       (bin_index + 1) * width / 10000 AS bin_end, count(*) AS event_count
FROM measured, chosen
GROUP BY ALL
