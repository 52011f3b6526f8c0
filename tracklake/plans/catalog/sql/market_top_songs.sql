WITH scores AS (
    SELECT
        run_date, market, track_key, artist_key,
        try_cast(playcount::HUGEINT * max(popularity) AS BIGINT) AS dual_score
    FROM (SELECT run_date, track_key, artist_key, popularity, unnest(available_markets) AS market FROM flat_catalog)
    JOIN daily_plays USING (run_date, track_key, artist_key)
    GROUP BY run_date, market, track_key, artist_key, playcount
)
SELECT
    run_date, market,
    row_number() OVER (
        PARTITION BY run_date, market ORDER BY dual_score DESC, track_key, artist_key
    )::INT AS market_rank,
    track_key, artist_key, dual_score
FROM scores
WHERE market IS NOT NULL AND dual_score IS NOT NULL
QUALIFY market_rank <= 50
