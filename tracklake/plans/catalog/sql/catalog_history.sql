WITH starts AS (
    SELECT *, to_json((track_name, artist_name, album_id, is_playable, country_cnt))::VARCHAR AS tracked
    FROM daily_tracks
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY track_id ORDER BY run_date)
)
SELECT
    track_id,
    row_number() OVER track::INT AS version_no,
    run_date AS valid_from,
    lead(run_date) OVER track AS valid_to,
    track_name, artist_name, album_id, is_playable, country_cnt
FROM starts
WINDOW track AS (PARTITION BY track_id ORDER BY run_date)
