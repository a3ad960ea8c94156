-- uses: filled_cells
SELECT
    country_code,
    year,
    max(scaled) FILTER (feature = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
    max(scaled) FILTER (feature = 'gdp_growth_pct') AS gdp_growth_pct,
    max(scaled) FILTER (feature = 'life_expectancy') AS life_expectancy,
    max(scaled) FILTER (feature = 'school_enrollment_pct') AS school_enrollment_pct,
    max(scaled) FILTER (feature = 'control_of_corruption') AS control_of_corruption,
    max(scaled) FILTER (feature = 'trade_pct_gdp') AS trade_pct_gdp
FROM filled_cells
WHERE fit = 'facts'
GROUP BY ALL
