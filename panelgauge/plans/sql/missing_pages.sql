-- uses: checked_pages
WITH landed AS (
    SELECT *, verdict IN ('ok', 'empty') AS usable FROM checked_pages WHERE feed = 'indicators'
), requests AS (
    SELECT request_id, greatest(max(pages_announced) FILTER (usable), 1) AS pages_expected
    FROM landed
    GROUP BY request_id
), expected AS (
    SELECT *, unnest(generate_series(1, pages_expected))::INT AS page_no FROM requests
)
SELECT
    request_id,
    page_no,
    pages_expected,
    count(page_id) AS attempts,
    last(http_status ORDER BY page_id) AS last_status
FROM expected LEFT JOIN landed USING (request_id, page_no)
GROUP BY request_id, page_no, pages_expected
HAVING bool_or(usable) IS NOT TRUE
