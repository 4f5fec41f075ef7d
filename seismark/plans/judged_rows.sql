-- The staged rows with their numbers widened, and what the not-null rules make of each.
SELECT *,
       CASE WHEN event_id IS NULL OR magnitude IS NULL THEN 'dropped'
            WHEN event_time IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'quarantined'
            ELSE 'valid' END AS verdict
FROM (SELECT * REPLACE (CASE WHEN isfinite(magnitude) THEN magnitude::DOUBLE END AS magnitude,
                        CASE WHEN isfinite(latitude) THEN latitude::DOUBLE END AS latitude,
                        CASE WHEN isfinite(longitude) THEN longitude::DOUBLE END AS longitude,
                        CASE WHEN isfinite(depth_km) THEN depth_km::DOUBLE END AS depth_km)
      FROM staged_quakes)
