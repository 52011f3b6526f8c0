WITH credits AS (
    SELECT
        run_date, track_key, track_id,
        generate_subscripts(artists, 1)::INT - 1 AS artist_pos,
        lower(trim(unnest(artists).name, ' ')) AS artist_key
    FROM flat_catalog
    WHERE track_id IS NOT NULL
)
SELECT run_date, track_key, artist_key, track_id, min(artist_pos) AS artist_pos
FROM credits SEMI JOIN flat_chart USING (run_date, track_key, artist_key)
GROUP BY run_date, track_key, artist_key, track_id
