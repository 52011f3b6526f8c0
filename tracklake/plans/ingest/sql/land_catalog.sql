SELECT * EXCLUDE (entry), entry ->> '$.id' AS track_id, entry ->> '$.name' AS track_name
FROM catalog_items
