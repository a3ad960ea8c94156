-- uses: valid_observations
SELECT
    indicator_code,
    country_code,
    year,
    record_id,
    country_name,
    value,
    fetched_at,
    count(*) OVER figure AS versions
FROM valid_observations
WINDOW figure AS (PARTITION BY indicator_code, country_code, year)
QUALIFY row_number() OVER (figure ORDER BY fetched_at DESC, record_id DESC) = 1
