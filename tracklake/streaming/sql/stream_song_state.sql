SELECT
    track_key, artist_key,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen,
    count(DISTINCT run_date) AS chart_days,
    max(playcount) FILTER (playcount >= 0) AS peak_playcount,
    first(playcount ORDER BY run_date DESC, playcount DESC) FILTER (playcount >= 0) AS latest_playcount
FROM chart_song_rows
GROUP BY track_key, artist_key
