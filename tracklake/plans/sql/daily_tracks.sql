-- The latest sighting of each track on each day.
SELECT * FROM flat_catalog
WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id, run_date ORDER BY landed_at DESC, record_id DESC) = 1
