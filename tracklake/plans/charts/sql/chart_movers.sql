WITH ranks AS (
    SELECT
        run_date, track_key, artist_key,
        rank() OVER (PARTITION BY run_date ORDER BY playcount DESC) AS chart_rank,
        run_date > min(run_date) OVER (PARTITION BY track_key, artist_key) AS seen_before
    FROM daily_plays
), days AS (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_date FROM (SELECT DISTINCT run_date FROM ranks)
), previous AS (
    SELECT next_date AS run_date, track_key, artist_key, chart_rank AS previous_rank
    FROM ranks JOIN days USING (run_date)
    WHERE next_date IS NOT NULL
)
SELECT
    run_date, track_key, artist_key, chart_rank, previous_rank,
    CASE
        WHEN chart_rank < previous_rank THEN 'up'
        WHEN chart_rank > previous_rank THEN 'down'
        WHEN chart_rank = previous_rank THEN 'same'
        WHEN chart_rank IS NULL THEN 'exit'
        WHEN seen_before THEN 'reentry'
        ELSE 'new'
    END AS movement
FROM ranks FULL JOIN previous USING (run_date, track_key, artist_key)
