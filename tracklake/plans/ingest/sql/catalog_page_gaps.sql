SELECT
    run_date, search_term, needed.attempt, page_offset, page_limit,
    CASE WHEN logged THEN 'failed' ELSE 'not_requested' END AS reason,
    landed.attempt IS NOT NULL AS recovered
FROM needed_requests AS needed LEFT JOIN landed_fetches AS landed USING (run_date, search_term)
WHERE document IS NULL
