WITH weeks AS (
    SELECT
        date_trunc('week', run_date)::DATE AS week_start, track_key, artist_key,
        sum(gain)::DECIMAL(38, 0) AS plays,
        count(*)::INT AS days_counted
    FROM overnight_gains
    GROUP BY week_start, track_key, artist_key
), previous AS (
    SELECT week_start + 7 AS week_start, track_key, artist_key, plays::DOUBLE / days_counted AS previous_rate FROM weeks
)
SELECT
    week_start, track_key, artist_key, plays, days_counted,
    rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS week_rank,
    plays::DOUBLE / days_counted / nullif(previous_rate, 0) AS growth
FROM weeks LEFT JOIN previous USING (week_start, track_key, artist_key)
