WITH staged AS (${judged_rows}),
outcomes AS (
    SELECT batch_id,
           CASE WHEN verdict <> 'valid' THEN verdict
                WHEN event_id IN (SELECT event_id FROM quakes)
                  OR row_number() OVER (PARTITION BY event_id, verdict ORDER BY batch_id, row_id) > 1
                THEN 'duplicate' ELSE 'inserted' END AS outcome
    FROM staged
),
batches AS (
    SELECT batch_id, count(*) AS received, count(*) FILTER (outcome = 'dropped') AS dropped,
           count(*) FILTER (outcome = 'quarantined') AS quarantined,
           count(*) FILTER (outcome = 'duplicate') AS duplicate,
           count(*) FILTER (outcome = 'inserted') AS inserted
    FROM outcomes GROUP BY batch_id
)
SELECT *, ((SELECT count(*) FROM quakes) + sum(inserted) OVER (ORDER BY batch_id))::BIGINT AS table_rows
FROM batches
