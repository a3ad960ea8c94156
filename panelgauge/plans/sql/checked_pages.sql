-- Every landed page with its verdict, its records and the page count of its header.
WITH landed AS (
    SELECT 'countries' AS feed, * FROM country_pages
    UNION ALL BY NAME
    SELECT 'indicators' AS feed, * FROM indicator_pages
), parsed AS (
    SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS document FROM landed
)
SELECT
    * EXCLUDE (body, document),
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
        WHEN coalesce(json_type(document, '$[1]'), 'NULL') = 'NULL' THEN 'empty'
        WHEN json_type(document, '$[1]') <> 'ARRAY' THEN 'malformed'
        WHEN json_array_length(document, '$[1]') = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    json_extract(document, '$[1][*]') AS records,
    TRY_CAST(regexp_extract(document ->> '$[0].pages', '^[0-9]+$') AS INT) AS pages_announced
FROM parsed
