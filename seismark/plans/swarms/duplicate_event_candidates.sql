WITH pairs AS (${duplicate_pairs})
SELECT event_id, same_as, gap_micros, magnitude_change FROM pairs
