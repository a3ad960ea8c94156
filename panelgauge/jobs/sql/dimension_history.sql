-- uses: parse_entities
WITH listings AS (
    SELECT code, name, region, income_level, fetched_at
    FROM parse_entities JOIN country_pages USING (page_id)
    QUALIFY row_number() OVER (PARTITION BY code, fetched_at ORDER BY page_id, record_no) = 1
), marked AS (
    SELECT
        *,
        row_number() OVER in_time = 1
            OR name IS DISTINCT FROM lag(name) OVER in_time
            OR region IS DISTINCT FROM lag(region) OVER in_time
            OR income_level IS DISTINCT FROM lag(income_level) OVER in_time AS opens
    FROM listings
    WINDOW in_time AS (PARTITION BY code ORDER BY fetched_at)
), numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY code ORDER BY fetched_at))::INT AS version_no
    FROM marked
)
SELECT
    code,
    version_no,
    name,
    region,
    income_level,
    min(fetched_at) AS valid_from,
    max(fetched_at) AS last_seen,
    lead(min(fetched_at)) OVER (PARTITION BY code ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY code, version_no, name, region, income_level
