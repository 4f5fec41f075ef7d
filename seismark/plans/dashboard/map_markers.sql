SELECT event_id,
       CASE WHEN magnitude >= 7 THEN 'purple' WHEN magnitude >= 6 THEN 'red' WHEN magnitude >= 5 THEN 'orange'
            WHEN magnitude >= 4 THEN 'yellow' ELSE 'green' END AS band,
       CASE band WHEN 'purple' THEN [190, 0, 245, 240] WHEN 'red' THEN [215, 20, 20, 235]
                 WHEN 'orange' THEN [255, 115, 0, 225] WHEN 'yellow' THEN [250, 205, 0, 210]
                 ELSE [50, 205, 110, 195] END AS color,
       greatest(35000, magnitude * magnitude * 7000) AS radius,
       radius * 2.4 AS glow_radius,
       list_append(color[1:3], 28) AS glow_color,
       [longitude, latitude] AS position,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS event_time_str,
       concat_ws(' | ', title, 'Magnitude ' || magnitude::FLOAT, 'Depth ' || depth_km::FLOAT || ' km',
                 event_time_str || ' UTC') AS description
FROM quakes
