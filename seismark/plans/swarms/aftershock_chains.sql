WITH RECURSIVE located AS (${located_events}),
parents AS MATERIALIZED (
    SELECT child.event_id,
           arg_min(parent.event_id, (-epoch_us(parent.event_time), parent.event_id)) AS parent_id
    FROM located AS child
    LEFT JOIN located AS parent
      ON parent.lat_cell = child.lat_cell AND parent.lon_cell = child.lon_cell
     AND parent.magnitude > child.magnitude AND parent.event_time < child.event_time
     AND epoch_us(parent.event_time) >= epoch_us(child.event_time) - 86400000000
    GROUP BY child.event_id
),
chains(event_id, parent_id, root_id, generation) AS (
    SELECT event_id, parent_id, event_id, 0 FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.event_id, parents.parent_id, root_id, generation + 1
    FROM chains JOIN parents ON parents.parent_id = chains.event_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM chains
