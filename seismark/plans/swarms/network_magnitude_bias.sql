WITH pairs AS (${duplicate_pairs}),
both_ways AS (
    SELECT left(event_id, 2) AS network, left(same_as, 2) AS other_network, magnitude_change AS difference FROM pairs
    UNION ALL
    SELECT left(same_as, 2), left(event_id, 2), -magnitude_change FROM pairs
)
SELECT network, other_network, count(*) AS shared_shocks, avg(difference) AS mean_difference,
       stddev_samp(difference) / sqrt(count(*)) AS standard_error
FROM both_ways WHERE network < other_network
GROUP BY network, other_network
