WITH features AS (${archived_features})
SELECT event_id, * EXCLUDE (event_id, well_formed) FROM features WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY snapshot_id, feature_index) = 1
