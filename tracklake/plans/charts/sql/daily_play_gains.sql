SELECT
    track_key, artist_key, run_date, playcount,
    lag(run_date) OVER song AS previous_date,
    playcount - lag(playcount) OVER song AS gain,
    gain < 0 AS is_recount,
    CASE WHEN gain >= 0 THEN gain / (run_date - previous_date) END AS plays_per_day
FROM daily_plays
WINDOW song AS (PARTITION BY track_key, artist_key ORDER BY run_date)
