WITH staged AS (${judged_rows}),
batches AS (
    SELECT batch_id, count(*) FILTER (verdict <> 'dropped') AS offered,
           count(*) FILTER (verdict = 'quarantined') AS violations,
           CASE WHEN offered = 0 THEN 'empty' WHEN violations > 0 THEN 'rolled_back'
                ELSE 'committed' END AS status
    FROM staged GROUP BY batch_id
),
inserts AS (
    SELECT event_id, min(batch_id) AS batch_id
    FROM staged JOIN batches USING (batch_id) ANTI JOIN quakes USING (event_id)
    WHERE verdict = 'valid' AND status = 'committed' GROUP BY event_id
)
SELECT batch_id, status, offered, violations, count(event_id) AS inserted
FROM batches LEFT JOIN inserts USING (batch_id)
GROUP BY ALL
