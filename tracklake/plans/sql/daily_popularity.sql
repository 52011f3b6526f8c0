-- Each song's greatest popularity per day.
SELECT run_date, track_key, artist_key, max(popularity) AS popularity
FROM catalog_song_rows
WHERE popularity IS NOT NULL
GROUP BY run_date, track_key, artist_key
