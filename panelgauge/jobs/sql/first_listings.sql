-- uses: parse_entities
SELECT code, name, region, income_level
FROM parse_entities
QUALIFY row_number() OVER (PARTITION BY code ORDER BY page_id, record_no) = 1
