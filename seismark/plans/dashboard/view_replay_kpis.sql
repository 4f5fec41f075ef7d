WITH windows AS (
    SELECT *, event_id IS NOT NULL AND (ingested_at IS NULL OR ingested_at <= viewed_at) AS seen
    FROM dashboard_views LEFT JOIN quakes ON event_time >= viewed_at - to_hours(window_hours)
)
SELECT view_id, count(*) FILTER (seen) AS total_events, max(magnitude) FILTER (seen) AS strongest,
       avg(magnitude) FILTER (seen) AS avg_magnitude, avg(depth_km) FILTER (seen) AS avg_depth_km,
       count(*) FILTER (NOT seen AND event_time <= viewed_at) AS missed_events
FROM windows
GROUP BY view_id
