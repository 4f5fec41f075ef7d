WITH events AS (
    SELECT event_id, nullif(lower(trim(string_split(place, ',')[-1], ' ')), '') AS region,
           radians(latitude) AS phi, radians(longitude) AS lam, latitude BETWEEN -90 AND 90 AS on_globe
    FROM quakes
), nearest AS (
    SELECT e.event_id, min({
        'metres': round(2 * 6371000 * asin(least(1, sqrt(
            sin((d.phi - e.phi) / 2) ^ 2 + cos(e.phi) * cos(d.phi) * sin((d.lam - e.lam) / 2) ^ 2))))::BIGINT,
        'id': d.event_id, 'region': d.region}) AS donor
    FROM events e, events d
    WHERE e.region IS NULL AND d.region IS NOT NULL AND e.on_globe AND d.on_globe
    GROUP BY ALL
)
SELECT event_id, donor.id AS donor_id, donor.metres AS distance_m, donor.region AS region
FROM events LEFT JOIN nearest USING (event_id)
WHERE events.region IS NULL
