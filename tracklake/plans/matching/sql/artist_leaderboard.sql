WITH sizes AS (
    SELECT run_date, artist_key, count(DISTINCT track_id) AS track_count FROM flat_catalog GROUP BY run_date, artist_key
)
SELECT
    run_date, artist_key,
    count(*) AS hot_song_count,
    sum(dual_score)::DECIMAL(38, 0) AS total_score,
    first(track_key ORDER BY dual_score DESC, track_key) AS best_track_key,
    rank() OVER (PARTITION BY run_date ORDER BY sum(dual_score) DESC) AS artist_rank,
    track_count
FROM hot_songs JOIN sizes USING (run_date, artist_key)
WHERE dual_score IS NOT NULL
GROUP BY run_date, artist_key, track_count
