WITH days AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date, max(run_date) OVER () AS newest
    FROM (SELECT DISTINCT run_date FROM chart_tracks)
), sightings AS (
    SELECT *, coalesce(
        lag(run_date) OVER (PARTITION BY track_key, artist_key ORDER BY run_date) != previous_date, true
    ) AS starts
    FROM (SELECT DISTINCT track_key, artist_key, run_date FROM chart_song_rows) JOIN days USING (run_date)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY track_key, artist_key ORDER BY run_date)::INT AS run_no FROM sightings
)
SELECT
    track_key, artist_key, run_no,
    min(run_date) AS start_date,
    max(run_date) AS end_date,
    count(*)::INT AS chart_days,
    bool_or(run_date = newest) AS is_open
FROM numbered
GROUP BY track_key, artist_key, run_no
