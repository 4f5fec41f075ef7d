SELECT floor(latitude / 10)::BIGINT AS lat_box, floor(longitude / 10)::BIGINT AS lon_box,
       count(*) AS event_count, avg(magnitude) AS avg_magnitude,
       log10(exp(1)) / (avg_magnitude - 2.495) AS b_value, b_value / sqrt(event_count) AS b_error,
       log10(event_count) + 2.5 * b_value AS a_value, 10 ** (a_value - 5 * b_value) AS expected_strong,
       count(*) FILTER (magnitude >= 5) AS observed_strong
FROM quakes
WHERE magnitude >= 2.5
GROUP BY 1, 2
HAVING count(*) >= 30
