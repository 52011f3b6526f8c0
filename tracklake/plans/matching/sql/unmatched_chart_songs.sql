SELECT
    run_date, track_key, artist_key,
    CASE
        WHEN [track_key, artist_key] IN (SELECT [track_key, artist_key] FROM catalog_song_rows) THEN 'other_day'
        WHEN artist_key IN (SELECT artist_key FROM catalog_song_rows) THEN 'title_unknown'
        ELSE 'artist_unknown'
    END AS reason,
    chart_rows
FROM (SELECT run_date, track_key, artist_key, count(*) AS chart_rows FROM chart_song_rows GROUP BY ALL)
ANTI JOIN catalog_song_rows USING (run_date, track_key, artist_key)
