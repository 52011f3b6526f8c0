SELECT
    record_id, run_date, track_id, artist_pos,
    artist_pos = 0 AS is_primary,
    credit.id AS artist_id,
    credit.name AS artist_name
FROM (
    SELECT
        record_id, run_date, track_id,
        generate_subscripts(artists, 1)::INT - 1 AS artist_pos,
        unnest(artists) AS credit
    FROM flat_catalog
)
