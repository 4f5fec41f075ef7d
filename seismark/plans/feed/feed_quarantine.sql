WITH polls AS (${judged_polls}),
features AS (${polled_features})
SELECT poll_id, feature_index, event_id, fault AS reason FROM features WHERE fault IS NOT NULL
UNION ALL
SELECT poll_id, -1, NULL, poll_fault FROM polls WHERE poll_fault IS NOT NULL
