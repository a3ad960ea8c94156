-- uses: page_records
SELECT
    page_id,
    record_no,
    record ->> '$.id' AS code,
    record ->> '$.name' AS name,
    record ->> '$.region.value' AS region,
    record ->> '$.incomeLevel.value' AS income_level
FROM page_records
WHERE feed = 'countries'
    AND code NOT IN ('', 'WLD')
    AND (record ->> '$.region.id') IS DISTINCT FROM 'NA'
