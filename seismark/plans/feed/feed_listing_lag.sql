WITH features AS (${polled_features}),
timed AS (
    SELECT make_timestamp(millis * 1000) AT TIME ZONE 'UTC' AS event_time, polled_at AS until
    FROM features WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id, feature_index) = 1
)
${daily_lag}
