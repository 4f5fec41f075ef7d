-- Each feature of the sound polls, with the reason why it is malformed, if it is.
SELECT poll_id, run_id, polled_at, feature_index,
       doc ->> '$.id' AS event_id,
       CASE WHEN json_type(doc, '$.properties.mag') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.properties.mag' AS DOUBLE) END AS magnitude,
       doc ->> '$.properties.place' AS place,
       CASE WHEN json_type(doc, '$.properties.time') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.properties.time' AS BIGINT) END AS millis,
       CASE WHEN json_type(doc, '$.geometry.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.geometry.coordinates[1]' AS DOUBLE) END AS latitude,
       CASE WHEN json_type(doc, '$.geometry.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.geometry.coordinates[0]' AS DOUBLE) END AS longitude,
       CASE WHEN json_type(doc, '$.geometry.coordinates[2]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.geometry.coordinates[2]' AS DOUBLE) END AS depth_km,
       doc ->> '$.properties.alert' AS alert,
       coalesce(CASE WHEN json_type(doc, '$.properties.tsunami') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN try_cast(doc ->> '$.properties.tsunami' AS DOUBLE) END <> 0, false) AS tsunami,
       CASE WHEN json_type(doc, '$.properties.sig') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.properties.sig' AS INTEGER) END AS sig,
       doc ->> '$.properties.magType' AS mag_type,
       doc ->> '$.properties.title' AS title,
       CASE WHEN event_id IS NULL THEN 'no_id'
            WHEN millis IS NULL THEN 'no_time'
            WHEN json_array_length(doc, '$.geometry.coordinates') IS DISTINCT FROM 3
            THEN 'bad_coordinates' END AS fault
FROM (
    SELECT poll_id, run_id, polled_at,
           unnest(features) AS doc, (generate_subscripts(features, 1) - 1)::INTEGER AS feature_index
    FROM (SELECT poll_id, run_id, polled_at, try(json_extract(body, '$.features[*]')) AS features
          FROM feed_polls WHERE http_status = 200)
)
