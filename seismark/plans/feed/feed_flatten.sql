WITH features AS (${archived_features})
SELECT * EXCLUDE (well_formed) FROM features WHERE well_formed
