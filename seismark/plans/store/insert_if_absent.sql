WITH staged AS (${judged_rows})
SELECT * FROM quakes
UNION ALL
SELECT * EXCLUDE (row_id, batch_id, verdict), TIMESTAMPTZ '2024-02-01 00:00:00+00'
FROM staged ANTI JOIN quakes USING (event_id)
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, row_id) = 1
