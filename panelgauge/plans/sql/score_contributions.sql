-- uses: filled_cells, fitted_weights, country_scores
WITH cells AS (
    SELECT *, scaled * weight * 100 AS points
    FROM filled_cells JOIN fitted_weights USING (fit, feature)
    WHERE fit = 'facts'
)
SELECT
    country_code,
    year,
    max(points) FILTER (feature = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
    max(points) FILTER (feature = 'gdp_growth_pct') AS gdp_growth_pct,
    max(points) FILTER (feature = 'life_expectancy') AS life_expectancy,
    max(points) FILTER (feature = 'school_enrollment_pct') AS school_enrollment_pct,
    max(points) FILTER (feature = 'control_of_corruption') AS control_of_corruption,
    max(points) FILTER (feature = 'trade_pct_gdp') AS trade_pct_gdp,
    score,
    sum(if(value IS NULL, points, 0)) AS filled_points
FROM cells JOIN country_scores USING (country_code, year)
GROUP BY ALL
