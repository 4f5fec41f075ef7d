WITH staged AS (${judged_rows}),
received AS (
    SELECT event_id, 1 AS phase, magnitude, event_time FROM quakes
    UNION ALL
    SELECT event_id,
           if(2 * batch_id::HUGEINT <= (SELECT min(batch_id)::HUGEINT + max(batch_id) FROM staged), 2, 4),
           magnitude, event_time
    FROM staged ANTI JOIN quakes USING (event_id)
    WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, row_id) = 1
)
SELECT *, count(*) OVER (PARTITION BY date_trunc('hour', event_time AT TIME ZONE 'UTC')) AS hour_events
FROM received
