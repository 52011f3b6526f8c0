SELECT
    plays.*,
    rated.run_date AS catalog_date,
    popularity,
    (plays.run_date - rated.run_date)::INT AS age_days,
    try_cast(playcount::HUGEINT * popularity AS BIGINT) AS dual_score
FROM daily_plays AS plays
ASOF LEFT JOIN daily_popularity AS rated
    ON plays.track_key = rated.track_key AND plays.artist_key = rated.artist_key AND plays.run_date >= rated.run_date
