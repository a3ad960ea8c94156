-- uses: checked_figures, parse_entities
WITH winners AS (
    SELECT *
    FROM checked_figures JOIN indicator_catalog USING (indicator_code)
    WHERE is_core AND reason IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY indicator_code, country_code, year
        ORDER BY fetched_at DESC, page_id DESC, record_no DESC
    )
)
SELECT
    row_number() OVER (ORDER BY country_code, year) AS id,
    country_code,
    any_value(country_name ORDER BY feature_order) AS country_name,
    year,
    max(value) FILTER (feature = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
    max(value) FILTER (feature = 'gdp_growth_pct') AS gdp_growth_pct,
    max(value) FILTER (feature = 'life_expectancy') AS life_expectancy,
    max(value) FILTER (feature = 'school_enrollment_pct') AS school_enrollment_pct,
    max(value) FILTER (feature = 'control_of_corruption') AS control_of_corruption,
    max(value) FILTER (feature = 'trade_pct_gdp') AS trade_pct_gdp,
    country_code IN (SELECT code FROM parse_entities) AS in_dimension
FROM winners
GROUP BY country_code, year
