SELECT
    credited_id AS artist_id,
    row_number() OVER (PARTITION BY credited_id ORDER BY popularity DESC NULLS LAST, track_id)::INT AS track_rank,
    track_id, track_name, popularity,
    credited_id IS NOT DISTINCT FROM first_id AS is_primary
FROM current_credits
QUALIFY track_rank <= 10
