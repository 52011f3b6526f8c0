-- Each song's greatest usable play count per day.
SELECT run_date, track_key, artist_key, max(playcount) AS playcount
FROM chart_song_rows
WHERE playcount >= 0
GROUP BY run_date, track_key, artist_key
