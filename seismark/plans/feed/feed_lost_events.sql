WITH features AS (${archived_features}),
listings AS (
    SELECT *, row_number() OVER in_order AS listing, first_value(snapshot_id) OVER in_order AS first_snapshot
    FROM features WHERE well_formed
    WINDOW in_order AS (PARTITION BY event_id ORDER BY snapshot_id, feature_index)
)
SELECT event_id, first_snapshot, snapshot_id AS complete_snapshot, magnitude, event_time,
       event_id IN (SELECT event_id FROM quakes) AS is_stored
FROM listings
WHERE magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY listing = min(listing) OVER (PARTITION BY event_id) AND listing > 1
