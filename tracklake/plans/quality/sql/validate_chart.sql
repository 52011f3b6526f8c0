WITH checked AS (
    SELECT record_id, run_date, concat_ws(
        ',',
        if(track_key != '', NULL, 'no_track_name'),
        if(artist_key != '', NULL, 'no_artist_name'),
        if(playcount >= 0, NULL, 'bad_playcount'),
        if(listeners >= 0, NULL, 'bad_listeners'),
        if(duration_ms >= 0, NULL, 'bad_duration')
    ) AS problems
    FROM flat_chart
)
SELECT record_id, run_date, problems = '' AS is_valid, problems FROM checked
