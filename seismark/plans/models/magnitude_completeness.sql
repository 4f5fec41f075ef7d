WITH placed AS (
    SELECT floor(latitude / 10)::BIGINT AS lat_box, floor(longitude / 10)::BIGINT AS lon_box,
           magnitude::DECIMAL(24, 11)::DECIMAL(18, 4) AS reported
    FROM quakes
),
fullest AS (
    SELECT lat_box, lon_box, floor(reported * 10) * 0.1 AS lowest FROM placed GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY lat_box, lon_box ORDER BY count(*) DESC, lowest) = 1
)
SELECT lat_box, lon_box, lowest::DOUBLE AS complete_from, count(*) AS event_count, avg(reported) AS avg_magnitude,
       log10(exp(1)) / (avg_magnitude - complete_from + 0.005) AS b_value, b_value / sqrt(event_count) AS b_error
FROM placed JOIN fullest USING (lat_box, lon_box)
WHERE reported >= lowest
GROUP BY 1, 2, 3
HAVING count(*) >= 30
