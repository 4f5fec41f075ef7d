WITH members AS (${episode_events}),
offsets AS (
    SELECT lat_cell, lon_cell, start_hour, (epoch_us(event_time) - epoch_us(start_hour)) / 3600000000 AS elapsed,
           (latitude - lat_cell * 0.45) * 111 AS north,
           (longitude - lon_cell * 0.45) * 111 * cos(radians(lat_cell * 0.45)) AS east
    FROM members
)
SELECT lat_cell, lon_cell, start_hour, count(*) AS event_count,
       covar_pop(north, elapsed) / nullif(var_pop(elapsed), 0) AS north_km_per_hour,
       covar_pop(east, elapsed) / nullif(var_pop(elapsed), 0) AS east_km_per_hour,
       sqrt(north_km_per_hour ** 2 + east_km_per_hour ** 2) AS km_per_hour,
       km_per_hour ** 2 * var_pop(elapsed) / nullif(var_pop(north) + var_pop(east), 0) AS explained_share
FROM offsets
GROUP BY lat_cell, lon_cell, start_hour
