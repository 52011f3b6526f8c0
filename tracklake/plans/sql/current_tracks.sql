-- The latest sighting of each track.
SELECT * FROM flat_catalog
WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY run_date DESC, landed_at DESC, record_id DESC) = 1
