WITH earlier AS (
    SELECT days.run_date, track_id, track_name AS old_name, popularity AS old_popularity, true AS was_listed
    FROM daily_tracks AS tracks JOIN catalog_days AS days ON days.previous_date = tracks.run_date
), later AS (
    SELECT run_date, track_id, track_name AS new_name, popularity AS new_popularity, true AS is_listed FROM daily_tracks
)
SELECT
    run_date, track_id, previous_date,
    CASE WHEN was_listed AND is_listed THEN 'changed' WHEN is_listed THEN 'added' ELSE 'removed' END AS change_type,
    old_name, new_name, old_popularity, new_popularity
FROM earlier FULL JOIN later USING (run_date, track_id) JOIN catalog_days USING (run_date)
WHERE previous_date IS NOT NULL
    AND (change_type != 'changed' OR old_name IS DISTINCT FROM new_name
        OR old_popularity IS DISTINCT FROM new_popularity)
