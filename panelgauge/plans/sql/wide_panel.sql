-- uses: latest_observations
SELECT
    country_code,
    any_value(country_name ORDER BY feature_order) AS country_name,
    year,
    max(value) FILTER (feature = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
    max(value) FILTER (feature = 'gdp_growth_pct') AS gdp_growth_pct,
    max(value) FILTER (feature = 'life_expectancy') AS life_expectancy,
    max(value) FILTER (feature = 'school_enrollment_pct') AS school_enrollment_pct,
    max(value) FILTER (feature = 'control_of_corruption') AS control_of_corruption,
    max(value) FILTER (feature = 'trade_pct_gdp') AS trade_pct_gdp
FROM latest_observations JOIN indicator_catalog USING (indicator_code)
WHERE is_core
GROUP BY country_code, year
