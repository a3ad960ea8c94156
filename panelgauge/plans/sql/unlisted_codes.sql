SELECT
    country_code,
    count(*) AS row_count,
    (
        SELECT min(code)
        FROM dim_country
        WHERE upper(trim(code, ' ')) = upper(trim(country_code, ' '))
    ) AS likely_code
FROM fact_economic
WHERE country_code NOT IN (SELECT code FROM dim_country)
GROUP BY country_code
