-- Every record of a good indicator page, with the reason for rejecting it if there is one.
-- uses: page_records
WITH fields AS (
    SELECT
        *,
        record ->> '$.countryiso3code' AS country_code,
        record ->> '$.country.value' AS country_name,
        trim(record ->> '$.date', ' ') AS date_text,
        trim(record ->> '$.value', ' ') AS value_text
    FROM page_records
    WHERE feed = 'indicators'
)
SELECT
    *,
    TRY_CAST(date_text AS INT) AS year,
    TRY_CAST(value_text AS DOUBLE) AS value,
    CASE
        WHEN value_text IS NULL THEN 'no_value'
        WHEN coalesce(country_code, '') = '' THEN 'no_code'
        WHEN NOT regexp_full_match(coalesce(date_text, ''), '[0-9]{4}') THEN 'bad_year'
        WHEN NOT regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR isfinite(value) IS NOT TRUE THEN 'bad_value'
        WHEN year NOT BETWEEN 2013 AND 2022 THEN 'out_of_range'
    END AS reason
FROM fields
