WITH staged AS (${judged_rows}),
stored AS (SELECT * EXCLUDE (ingested_at) FROM quakes),
latest AS (
    SELECT * EXCLUDE (row_id, batch_id, verdict) FROM staged WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, row_id DESC) = 1
),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM stored)
SELECT *, if(event_id IN (SELECT event_id FROM stored), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (event_id)
