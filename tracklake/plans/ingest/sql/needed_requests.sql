-- The probe and the pages that each fetch needs, each with its last good reply.
WITH replies AS (
    SELECT
        run_date, search_term, attempt, page_offset, page_limit,
        arg_max(document, response_id) FILTER (document IS NOT NULL) AS document,
        true AS logged
    FROM judged_catalog_responses
    GROUP BY run_date, search_term, attempt, page_offset, page_limit
), probes AS (
    SELECT
        run_date, search_term, attempt,
        any_value(document -> '$.tracks.total') FILTER (page_offset = 0 AND page_limit = 1) AS stated
    FROM replies
    GROUP BY run_date, search_term, attempt
), fetches AS (
    SELECT
        * EXCLUDE (stated),
        coalesce(CASE WHEN json_type(stated) IN ('BIGINT', 'UBIGINT') THEN try_cast(stated AS BIGINT) END, 0) AS total
    FROM probes
), needed AS (
    SELECT *, 0 AS page_offset, 1 AS page_limit FROM fetches
    UNION ALL
    SELECT *, unnest(range(0, total // 2, 50))::INT, 50 FROM fetches
)
SELECT * FROM needed LEFT JOIN replies USING (run_date, search_term, attempt, page_offset, page_limit)
