-- Each catalog reply once, with its body as a document if the reply is good.
SELECT DISTINCT
    * EXCLUDE (body),
    CASE WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS document
FROM catalog_responses
