WITH songs AS (
    SELECT
        run_date, popularity,
        ln(1 + playcount::DOUBLE) AS log_plays,
        (rank() OVER by_plays + count(*) OVER by_plays) / 2 AS plays_rank,
        (rank() OVER by_popularity + count(*) OVER by_popularity) / 2 AS popularity_rank
    FROM daily_plays JOIN daily_popularity USING (run_date, track_key, artist_key)
    WINDOW
        by_plays AS (PARTITION BY run_date ORDER BY playcount),
        by_popularity AS (PARTITION BY run_date ORDER BY popularity)
)
SELECT
    run_date,
    count(*) AS song_count,
    nullif(corr(log_plays, popularity), 'NaN') AS pearson,
    nullif(corr(plays_rank, popularity_rank), 'NaN') AS spearman
FROM songs
GROUP BY run_date
