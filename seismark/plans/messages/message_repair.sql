WITH messages AS (${decoded_messages}),
rejects AS (
    SELECT msg_offset,
           CASE WHEN doc IS NULL THEN 'unreadable' WHEN event_id IS NULL THEN 'no_id'
                WHEN magnitude IS NULL THEN 'no_magnitude' WHEN event_time IS NULL THEN 'no_time'
                WHEN latitude IS NULL THEN 'no_latitude' ELSE 'no_longitude' END AS reason,
           regexp_replace(try(decode(payload)), '(?s)^\s*\[(.*)\]\s*$', '\1') AS text
    FROM messages JOIN (SELECT DISTINCT msg_offset, payload FROM quake_messages) USING (msg_offset)
    WHERE NOT valid
),
reread AS (
    SELECT msg_offset, reason,
           doc ->> '$.event_id' AS event_id,
           try_cast(doc ->> '$.magnitude' AS FLOAT)::DOUBLE AS magnitude,
           doc ->> '$.place' AS place,
           CASE WHEN regexp_matches(doc ->> '$.event_time', '^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$')
                THEN try_cast(doc ->> '$.event_time' AS TIMESTAMPTZ)
                WHEN regexp_matches(doc ->> '$.event_time', '^[0-9-]{10}T[0-9:.]+$')
                THEN try_cast(doc ->> '$.event_time' AS TIMESTAMP) AT TIME ZONE 'UTC' END AS event_time,
           try_cast(doc ->> '$.latitude' AS FLOAT)::DOUBLE AS latitude,
           try_cast(doc ->> '$.longitude' AS FLOAT)::DOUBLE AS longitude,
           try_cast(doc ->> '$.depth_km' AS FLOAT)::DOUBLE AS depth_km,
           doc ->> '$.alert' AS alert,
           CASE WHEN (doc ->> '$.tsunami') IN ('true', '1') THEN true
                WHEN (doc ->> '$.tsunami') IN ('false', '0') THEN false END AS tsunami,
           CASE WHEN regexp_matches(doc ->> '$.sig', '^-?[0-9]+$') THEN try_cast(doc ->> '$.sig' AS INTEGER) END AS sig,
           doc ->> '$.mag_type' AS mag_type,
           doc ->> '$.title' AS title
    FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM rejects)
)
SELECT * REPLACE (if(isfinite(depth_km), depth_km, NULL) AS depth_km) FROM reread
WHERE event_id IS NOT NULL AND event_time IS NOT NULL
  AND isfinite(magnitude) AND isfinite(latitude) AND isfinite(longitude)
