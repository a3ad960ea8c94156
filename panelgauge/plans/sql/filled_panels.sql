-- The filled features of every fit as columns.
-- uses: filled_cells
SELECT
    fit,
    country_code,
    country_name,
    year,
    max(filled) FILTER (feature = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
    max(filled) FILTER (feature = 'gdp_growth_pct') AS gdp_growth_pct,
    max(filled) FILTER (feature = 'life_expectancy') AS life_expectancy,
    max(filled) FILTER (feature = 'school_enrollment_pct') AS school_enrollment_pct,
    max(filled) FILTER (feature = 'control_of_corruption') AS control_of_corruption,
    max(filled) FILTER (feature = 'trade_pct_gdp') AS trade_pct_gdp
FROM filled_cells
GROUP BY ALL
