SELECT stage, as_of, window_hours,
       CASE WHEN stage = 'before' THEN 'missing'
            WHEN stage = 'loaded' AND latest >= as_of - to_hours(window_hours) THEN 'ready'
            ELSE 'empty' END AS state,
       CASE stage WHEN 'created' THEN 0 WHEN 'loaded' THEN events END AS stored_rows
FROM (VALUES ('before'), ('created'), ('loaded')) AS stages(stage),
     (VALUES (TIMESTAMPTZ '2024-01-31 00:00:00+00'), (TIMESTAMPTZ '2024-02-15 00:00:00+00')) AS clocks(as_of),
     (VALUES (1), (6), (24), (168)) AS windows(window_hours),
     (SELECT count(*) AS events, max(event_time) AS latest FROM quakes)
