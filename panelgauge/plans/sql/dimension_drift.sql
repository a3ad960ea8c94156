-- uses: parse_entities
WITH listed AS (
    SELECT *
    FROM parse_entities
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY page_id DESC, record_no DESC) = 1
), compared AS (
    SELECT
        code,
        unnest(['name', 'region', 'income_level']) AS attribute,
        unnest([kept.name, kept.region, kept.income_level]) AS stored_value,
        unnest([listed.name, listed.region, listed.income_level]) AS listed_value
    FROM dim_country kept JOIN listed USING (code)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM listed_value
