WITH RECURSIVE walk AS (
    SELECT * FROM (SELECT feed, run_date, NULL::VARCHAR AS field_path, unnest(entries) AS node FROM current_files)
    WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT
        feed, run_date,
        CASE json_type(node) WHEN 'ARRAY' THEN field_path || '[]' ELSE concat_ws('.', field_path, child.key) END,
        child.value
    FROM walk, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), typed AS (
    SELECT
        *,
        lower(coalesce(json_type(node), 'null')) AS own_name,
        regexp_replace(replace(own_name, 'varchar', 'string'), 'u?bigint|double', 'number') AS json_type
    FROM walk
    WHERE field_path IS NOT NULL
)
SELECT
    feed, run_date, field_path, json_type,
    count(*) AS value_count,
    min(run_date) OVER field AS first_seen,
    max(run_date) OVER field AS last_seen
FROM typed
GROUP BY feed, run_date, field_path, json_type
WINDOW field AS (PARTITION BY feed, field_path, json_type)
