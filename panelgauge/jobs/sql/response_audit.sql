-- uses: checked_pages
SELECT
    feed,
    page_id,
    verdict,
    (CASE verdict WHEN 'ok' THEN len(records) WHEN 'empty' THEN 0 END)::INT AS records
FROM checked_pages
