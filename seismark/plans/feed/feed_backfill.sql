WITH features AS (${archived_features})
SELECT event_id, magnitude::FLOAT::DOUBLE AS magnitude, place, event_time,
       latitude::FLOAT::DOUBLE AS latitude, longitude::FLOAT::DOUBLE AS longitude,
       depth_km::FLOAT::DOUBLE AS depth_km, alert, tsunami, sig, mag_type, title
FROM features ANTI JOIN quakes USING (event_id)
WHERE well_formed AND magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY snapshot_id, feature_index) = 1
