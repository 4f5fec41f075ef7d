-- The stored events with their default grid cell, UTC date and clock hour.
SELECT *,
       round((latitude / 0.45::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lat_cell,
       round((longitude / 0.45::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lon_cell,
       (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
       date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start
FROM quakes
