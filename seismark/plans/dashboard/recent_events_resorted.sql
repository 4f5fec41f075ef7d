WITH latest AS (
    SELECT *, (row_number() OVER (ORDER BY event_time DESC, event_id))::INTEGER AS recent_position
    FROM quakes WHERE event_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
    QUALIFY recent_position <= 100
),
keyed AS (
    SELECT *, CASE sort_column WHEN 'event_time' THEN epoch_us(event_time) WHEN 'magnitude' THEN magnitude
                               WHEN 'depth_km' THEN depth_km WHEN 'tsunami' THEN tsunami::INTEGER END AS number,
              CASE sort_column WHEN 'place' THEN place END AS text
    FROM latest, unnest(['event_time', 'magnitude', 'depth_km', 'place', 'tsunami']) AS columns(sort_column)
)
SELECT sort_column, 'asc' AS direction,
       (row_number() OVER (PARTITION BY sort_column
                           ORDER BY number NULLS LAST, text NULLS LAST, recent_position))::INTEGER AS position,
       event_id, recent_position
FROM keyed
UNION ALL
SELECT sort_column, 'desc',
       (row_number() OVER (PARTITION BY sort_column
                           ORDER BY number DESC NULLS LAST, text DESC NULLS LAST, recent_position))::INTEGER,
       event_id, recent_position
FROM keyed
