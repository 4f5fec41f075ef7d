SELECT coalesce(nullif(lower(trim(string_split(place, ',')[-1], ' ')), ''), 'unknown') AS region,
       count(*) AS event_count, max(magnitude) AS strongest, max(sig) AS max_sig,
       count(*) FILTER (tsunami) AS tsunami_events,
       arg_max(lower(trim(alert, ' ')),
               list_position(['green', 'yellow', 'orange', 'red'], lower(trim(alert, ' ')))) AS worst_alert,
       max(event_time) AS last_event_time
FROM quakes
GROUP BY ALL
