SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS event_count,
       count(*) FILTER (latitude NOT BETWEEN -90 AND 90) AS bad_latitude,
       count(*) FILTER (longitude NOT BETWEEN -180 AND 180) AS bad_longitude,
       count(*) FILTER (magnitude < 2.5) AS below_feed_minimum,
       count(*) FILTER (depth_km IS NULL) AS no_depth,
       count(*) FILTER (depth_km < 0) AS negative_depth,
       count(*) FILTER (place IS NULL OR trim(place, ' ') = '') AS no_place,
       count(*) FILTER (tsunami IS NULL) AS no_tsunami_flag,
       count(*) FILTER (event_time > ingested_at) AS future_dated
FROM quakes
GROUP BY ALL
