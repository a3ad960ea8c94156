SELECT
    year,
    count(*) AS total_rows,
    count(*) FILTER (isfinite(gdp_per_capita_usd) IS NOT TRUE) AS missing_gdp_pc,
    count(*) FILTER (isfinite(gdp_growth_pct) IS NOT TRUE) AS missing_gdp_growth,
    count(*) FILTER (isfinite(life_expectancy) IS NOT TRUE) AS missing_life_exp,
    count(*) FILTER (isfinite(school_enrollment_pct) IS NOT TRUE) AS missing_school,
    count(*) FILTER (isfinite(control_of_corruption) IS NOT TRUE) AS missing_corruption,
    count(*) FILTER (isfinite(trade_pct_gdp) IS NOT TRUE) AS missing_trade
FROM fact_economic
GROUP BY year
