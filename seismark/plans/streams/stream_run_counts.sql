WITH polls AS (${judged_polls}),
features AS (${polled_features}),
messages AS (${decoded_messages}),
published AS (
    SELECT (SELECT count(poll_fault) FROM polls) AS failed_polls, count(*) AS listed, count(fault) AS malformed,
           count(DISTINCT event_id) FILTER (fault IS NULL) AS published, listed - malformed - published AS repeated
    FROM features
),
ingested AS (
    SELECT count(*) AS received, count(*) FILTER (event_id IS NULL OR magnitude IS NULL) AS dropped,
           count(*) FILTER (NOT valid) - dropped AS quarantined,
           count(DISTINCT event_id) FILTER (valid AND event_id NOT IN (SELECT event_id FROM quakes)) AS inserted,
           received - dropped - quarantined - inserted AS duplicate
    FROM quake_messages JOIN messages USING (msg_offset)
)
SELECT 'publish' AS job, * FROM (UNPIVOT published ON * INTO NAME counter VALUE total)
UNION ALL
SELECT 'ingest', * FROM (UNPIVOT ingested ON * INTO NAME counter VALUE total)
