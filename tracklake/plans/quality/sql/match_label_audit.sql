SELECT
    chart_record_id, catalog_record_id,
    count(*) AS label_count,
    count(*) FILTER (same_song) AS same_votes,
    count(*) FILTER (NOT same_song) AS different_votes,
    CASE
        WHEN chart_record_id NOT IN (SELECT record_id FROM chart_tracks) THEN 'unknown_record'
        WHEN catalog_record_id NOT IN (SELECT record_id FROM catalog_tracks) THEN 'unknown_record'
        ELSE ['undecided', 'settled', 'disputed'][count(DISTINCT same_song) + 1]
    END AS status
FROM match_labels
GROUP BY chart_record_id, catalog_record_id
