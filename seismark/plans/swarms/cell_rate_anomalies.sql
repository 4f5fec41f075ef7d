WITH located AS (${located_events}),
days AS (
    SELECT lat_cell, lon_cell, event_date, count(*) AS event_count, max(magnitude) AS max_magnitude
    FROM located GROUP BY ALL
)
SELECT lat_cell, lon_cell, event_date, event_count, prior_events,
       7 * event_count / nullif(prior_events, 0) AS rate_ratio, max_magnitude
FROM (SELECT *, (SELECT coalesce(sum(event_count), 0)::BIGINT FROM days AS prior
                 WHERE prior.lat_cell = days.lat_cell AND prior.lon_cell = days.lon_cell
                   AND days.event_date - prior.event_date BETWEEN 1 AND 7) AS prior_events
      FROM days WHERE event_count >= 10)
WHERE 7 * event_count >= 5 * prior_events
