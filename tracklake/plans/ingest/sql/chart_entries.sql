-- The entries of the last good reply to each chart request.
WITH answers AS (
    SELECT run_date, chart_name, document -> '$.tracks.track' AS listed
    FROM judged_chart_responses
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, chart_name ORDER BY attempt DESC, response_id DESC) = 1
), lists AS (
    SELECT *, CASE json_type(listed) WHEN 'ARRAY' THEN listed -> '$[*]' WHEN 'OBJECT' THEN [listed] END AS entries
    FROM answers
)
SELECT run_date, chart_name, generate_subscripts(entries, 1)::INT AS item_no, unnest(entries) AS entry
FROM lists
