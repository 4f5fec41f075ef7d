SELECT event_id,
       CASE WHEN latitude BETWEEN 10 AND 25 AND longitude BETWEEN -100 AND -85 THEN 'trough'
            WHEN latitude BETWEEN -25 AND -10 AND abs(longitude) BETWEEN 175 AND 180 THEN 'date_line' END AS box,
       latitude, longitude, magnitude, event_time
FROM quakes
WHERE box IS NOT NULL
