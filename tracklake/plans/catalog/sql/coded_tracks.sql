-- The current tracks with their cleaned recording codes.
SELECT *, nullif(regexp_replace(upper(external_ids.isrc), '[- ]', '', 'g'), '') AS isrc FROM current_tracks
