WITH features AS (${polled_features})
SELECT event_id, magnitude, place,
       replace(strftime(make_timestamp(millis * 1000), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
       latitude, longitude, depth_km, alert, tsunami, sig, mag_type, title
FROM features
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id, feature_index) = 1
