-- uses: fact_cells
WITH expected AS (
    SELECT code AS country_code, unnest(generate_series(2013, 2022))::INT AS year, region
    FROM dim_country
), found AS (
    SELECT country_code, year, count(value) > 0 AS has_data FROM fact_cells GROUP BY ALL
)
SELECT
    country_code,
    year,
    region,
    if(has_data IS NULL, 'no_row', 'empty_row') AS gap,
    (count(*) FILTER (has_data) OVER (PARTITION BY country_code))::INT AS years_with_data
FROM expected LEFT JOIN found USING (country_code, year)
QUALIFY has_data IS NOT TRUE
