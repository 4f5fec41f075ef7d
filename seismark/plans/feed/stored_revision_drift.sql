WITH features AS (${archived_features}),
pairs AS (
    SELECT quakes.magnitude::DECIMAL(24, 11)::DECIMAL(18, 4) AS stored,
           features.magnitude::DECIMAL(24, 11)::DECIMAL(18, 4) AS latest
    FROM quakes JOIN features USING (event_id) WHERE features.magnitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY snapshot_id DESC, feature_index DESC) = 1
)
SELECT CASE WHEN stored >= 7 THEN 'purple' WHEN stored >= 6 THEN 'red' WHEN stored >= 5 THEN 'orange'
            WHEN stored >= 4 THEN 'yellow' ELSE 'green' END AS stored_band,
       CASE WHEN latest >= 7 THEN 'purple' WHEN latest >= 6 THEN 'red' WHEN latest >= 5 THEN 'orange'
            WHEN latest >= 4 THEN 'yellow' ELSE 'green' END AS latest_band,
       count(*) AS event_count, count(*) FILTER (latest > stored) AS raised,
       count(*) FILTER (latest < stored) AS lowered, avg(abs(latest - stored)) AS mean_abs_change,
       max(abs(latest - stored))::DOUBLE AS max_abs_change
FROM pairs
GROUP BY ALL
