SELECT
    track_key, artist_key, run_date, gain,
    median(gain::DOUBLE) OVER recent AS baseline,
    count(*) OVER recent::INT AS baseline_days,
    gain / baseline AS ratio
FROM overnight_gains
WINDOW recent AS (
    PARTITION BY track_key, artist_key ORDER BY run_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 3 AND baseline > 0 AND gain > 3 * baseline
