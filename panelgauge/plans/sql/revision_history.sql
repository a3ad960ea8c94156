-- uses: valid_observations
WITH deliveries AS (
    SELECT
        record_id,
        indicator_code,
        country_code,
        year,
        fetched_at,
        lag(value) OVER (
            PARTITION BY indicator_code, country_code, year ORDER BY fetched_at, record_id
        ) AS previous_value,
        value
    FROM valid_observations
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY indicator_code, country_code, year ORDER BY fetched_at, record_id
    ) AS revision_no
FROM deliveries
WHERE value <> previous_value
