WITH releases AS (
    SELECT
        run_date, track_key, artist_key, best.popularity,
        min(track_id) FILTER (listed.popularity = best.popularity) AS track_id,
        count(DISTINCT track_id) AS releases
    FROM flat_catalog AS listed JOIN daily_popularity AS best USING (run_date, track_key, artist_key)
    WHERE listed.popularity IS NOT NULL
    GROUP BY run_date, track_key, artist_key, best.popularity
)
SELECT
    *,
    try_cast(playcount::HUGEINT * popularity AS BIGINT) AS dual_score,
    CASE WHEN dual_score IS NOT NULL THEN rank() OVER (PARTITION BY run_date ORDER BY dual_score DESC) END AS day_rank
FROM daily_plays JOIN releases USING (run_date, track_key, artist_key)
