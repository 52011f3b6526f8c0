-- The latest upload to each path, with its feed, day, status and entries.
WITH latest AS (
    SELECT
        file_path, file_text,
        count(*) OVER (PARTITION BY file_path) AS uploads,
        regexp_extract(file_path, '^(?:chart/top_tracks|catalog/track_lists)/(\d{8})/[^/]+\.json$', 1) AS digits,
        CASE WHEN json_valid(file_text) THEN file_text END::JSON AS document
    FROM raw_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
), dated AS (
    SELECT *, CASE WHEN digits >= '0001' THEN try_strptime(digits, '%Y%m%d')::DATE END AS run_date FROM latest
)
SELECT
    file_path, file_text, uploads, run_date,
    CASE WHEN run_date IS NOT NULL THEN split_part(file_path, '/', 1) END AS feed,
    CASE
        WHEN run_date IS NULL THEN 'bad_path'
        WHEN document IS NULL THEN 'broken'
        WHEN json_type(document) != 'ARRAY' THEN 'not_array'
        WHEN json_array_length(document) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    CASE WHEN status IN ('ok', 'empty') THEN document -> '$[*]' END AS entries
FROM dated
