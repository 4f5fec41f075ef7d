WITH features AS (${archived_features}),
sightings AS (
    SELECT *, (magnitude, event_time, latitude, longitude, depth_km) AS reported
    FROM features WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY event_id, snapshot_id ORDER BY feature_index) = 1
),
numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY event_id ORDER BY snapshot_id))::INTEGER AS version
    FROM (SELECT *, reported IS DISTINCT FROM
                        lag(reported) OVER (PARTITION BY event_id ORDER BY snapshot_id) AS starts
          FROM sightings)
)
SELECT event_id, version, magnitude, event_time, latitude, longitude, depth_km,
       min(snapshot_id) AS from_snapshot,
       lead(min(snapshot_id)) OVER (PARTITION BY event_id ORDER BY version) AS to_snapshot,
       count(*) AS sightings
FROM numbered
GROUP BY event_id, version, magnitude, event_time, latitude, longitude, depth_km
