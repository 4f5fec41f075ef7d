WITH messages AS (${decoded_messages}),
known AS (
    SELECT ['event_id', 'magnitude', 'place', 'event_time', 'latitude', 'longitude', 'depth_km',
            'alert', 'tsunami', 'sig', 'mag_type', 'title'] AS names
),
fields AS (
    SELECT msg_offset, doc, names, unnest(list_distinct(json_keys(doc) || names)) AS field
    FROM messages, known WHERE doc IS NOT NULL
)
SELECT field,
       CASE coalesce(json_type(doc, '/' || field), 'missing')
            WHEN 'missing' THEN 'missing' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            ELSE 'number' END AS kind,
       list_contains(names, field) AS is_known, count(*) AS message_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM fields
GROUP BY ALL
