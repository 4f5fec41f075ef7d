-- Each feature of the archived snapshots.
SELECT snapshot_id, feature_index,
       feature.id AS event_id,
       feature.properties.mag AS magnitude,
       feature.properties.place AS place,
       make_timestamp(feature.properties.time * 1000) AT TIME ZONE 'UTC' AS event_time,
       feature.geometry.coordinates[2] AS latitude,
       feature.geometry.coordinates[1] AS longitude,
       feature.geometry.coordinates[3] AS depth_km,
       feature.properties.alert AS alert,
       coalesce(feature.properties.tsunami <> 0, false) AS tsunami,
       feature.properties.sig AS sig,
       feature.properties.magtype AS mag_type,
       feature.properties.title AS title,
       coalesce(event_id IS NOT NULL AND event_time IS NOT NULL
                AND len(feature.geometry.coordinates) = 3, false) AS well_formed
FROM (SELECT snapshot_id, unnest(features) AS feature,
             (generate_subscripts(features, 1) - 1)::INTEGER AS feature_index
      FROM feed_archive)
