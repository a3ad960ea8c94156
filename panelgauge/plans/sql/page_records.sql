-- Every record of a good page, with its place in the page.
-- uses: checked_pages
SELECT
    * EXCLUDE (records),
    unnest(records) AS record,
    generate_subscripts(records, 1)::INT AS record_no
FROM checked_pages
WHERE verdict = 'ok'
