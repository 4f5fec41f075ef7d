-- Each poll with the reason why it failed, if it did.
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN try(json_type(body, '$.features')) IS DISTINCT FROM 'ARRAY' THEN 'no_features' END AS poll_fault
FROM feed_polls
