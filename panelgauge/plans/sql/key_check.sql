WITH keyed AS (
    SELECT
        'fact_economic' AS source_table,
        NULL::VARCHAR AS indicator_code,
        country_code,
        year,
        id,
        [
            gdp_per_capita_usd, gdp_growth_pct, life_expectancy,
            school_enrollment_pct, control_of_corruption, trade_pct_gdp
        ] AS figures
    FROM fact_economic
    UNION ALL
    SELECT 'observations', indicator_code, country_code, year, record_id, [value]
    FROM observations
    WHERE country_code IS NOT NULL AND year IS NOT NULL
)
SELECT
    source_table,
    indicator_code,
    country_code,
    year,
    count(*) AS row_count,
    count(DISTINCT [if(isfinite(x), x + 0, NULL) FOR x IN figures]) AS variants,
    min(id) AS first_id,
    max(id) AS last_id
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
