-- Each message once. doc is null unless the payload is one whole JSON object.
SELECT *, event_id IS NOT NULL AND magnitude IS NOT NULL AND event_time IS NOT NULL
          AND latitude IS NOT NULL AND longitude IS NOT NULL AS valid
FROM (
    SELECT msg_offset, sent_at, doc,
           doc ->> '$.event_id' AS event_id,
           CASE WHEN json_type(doc, '$.magnitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '$.magnitude' AS FLOAT) END AS magnitude,
           doc ->> '$.place' AS place,
           CASE WHEN regexp_matches(doc ->> '$.event_time', '^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$')
                THEN try_cast(doc ->> '$.event_time' AS TIMESTAMPTZ)
                WHEN regexp_matches(doc ->> '$.event_time', '^[0-9-]{10}T[0-9:.]+$')
                THEN try_cast(doc ->> '$.event_time' AS TIMESTAMP) AT TIME ZONE 'UTC' END AS event_time,
           CASE WHEN json_type(doc, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '$.latitude' AS FLOAT) END AS latitude,
           CASE WHEN json_type(doc, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '$.longitude' AS FLOAT) END AS longitude,
           CASE WHEN json_type(doc, '$.depth_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '$.depth_km' AS FLOAT) END AS depth_km,
           doc ->> '$.alert' AS alert,
           CASE WHEN json_type(doc, '$.tsunami') = 'BOOLEAN'
                THEN (doc ->> '$.tsunami') = 'true' END AS tsunami,
           CASE WHEN json_type(doc, '$.sig') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.sig' AS INTEGER) END AS sig,
           doc ->> '$.mag_type' AS mag_type,
           doc ->> '$.title' AS title
    FROM (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
        FROM (SELECT DISTINCT msg_offset, sent_at, try(decode(payload)) AS text FROM quake_messages)
    )
)
