WITH RECURSIVE pairs AS MATERIALIZED (${duplicate_pairs}),
links AS (
    FROM pairs QUALIFY row_number() OVER (PARTITION BY same_as, left(event_id, 2) ORDER BY gap_micros, event_id) = 1
),
shocks(event_id, first_id) AS (
    SELECT event_id, event_id FROM quakes ANTI JOIN links USING (event_id)
    UNION ALL
    SELECT links.event_id, CASE WHEN first_id = same_as THEN first_id ELSE links.event_id END
    FROM shocks JOIN links ON links.same_as = shocks.event_id
),
merged AS (
    SELECT first_id AS event_id, avg(magnitude) AS mean, max(magnitude) - min(magnitude) AS spread, count(*) AS reports
    FROM shocks JOIN quakes USING (event_id) GROUP BY first_id
)
SELECT event_id, mean AS magnitude, place, event_time, latitude, longitude, depth_km, alert, tsunami, sig, mag_type,
       title, spread AS magnitude_spread, reports
FROM merged JOIN quakes USING (event_id)
