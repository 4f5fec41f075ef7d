WITH timed AS (SELECT event_time, ingested_at AS until FROM quakes WHERE ingested_at IS NOT NULL)
${daily_lag}
