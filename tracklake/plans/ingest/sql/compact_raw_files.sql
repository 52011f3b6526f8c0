SELECT
    feed, run_date,
    count(entries) AS files_compacted,
    count(*) - count(entries) AS files_skipped,
    coalesce(sum(len(entries)), 0)::BIGINT AS record_count
FROM current_files
WHERE feed IS NOT NULL
GROUP BY feed, run_date
