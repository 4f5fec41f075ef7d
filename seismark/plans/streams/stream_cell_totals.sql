WITH staged AS (${judged_rows})
SELECT round((latitude / 0.45::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lat_cell,
       round((longitude / 0.45::DOUBLE)::DECIMAL(24, 11))::BIGINT AS lon_cell,
       count(*) AS event_count, max(magnitude) AS max_magnitude, avg(magnitude) AS avg_magnitude,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT * FROM staged WHERE verdict = 'valid'
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, row_id) = 1)
GROUP BY ALL
