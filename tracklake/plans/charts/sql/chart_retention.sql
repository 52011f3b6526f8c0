WITH songs AS (
    SELECT date_trunc('week', min(run_date))::DATE AS cohort_week, list(date_trunc('week', run_date)::DATE) AS weeks
    FROM chart_song_rows
    GROUP BY track_key, artist_key
), followed AS (
    SELECT
        *,
        unnest(generate_series(0, ((SELECT max(run_date) FROM chart_tracks) - cohort_week) // 7))::INT AS week_offset
    FROM songs
)
SELECT
    cohort_week, week_offset,
    count(*) AS cohort_songs,
    count(*) FILTER (list_contains(weeks, cohort_week + 7 * week_offset)) AS active_songs,
    active_songs / cohort_songs AS retention
FROM followed
GROUP BY cohort_week, week_offset
