-- uses: wide_panel
SELECT
    id,
    country_code,
    country_name,
    year,
    if(isfinite(gdp_per_capita_usd), gdp_per_capita_usd, NULL) AS gdp_per_capita_usd,
    if(isfinite(gdp_growth_pct), gdp_growth_pct, NULL) AS gdp_growth_pct,
    if(isfinite(life_expectancy), life_expectancy, NULL) AS life_expectancy,
    if(isfinite(school_enrollment_pct), school_enrollment_pct, NULL) AS school_enrollment_pct,
    if(isfinite(control_of_corruption), control_of_corruption, NULL) AS control_of_corruption,
    if(isfinite(trade_pct_gdp), trade_pct_gdp, NULL) AS trade_pct_gdp,
    false AS appended
FROM fact_economic
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM fact_economic)
        + row_number() OVER (ORDER BY country_code, year),
    *,
    true
FROM wide_panel ANTI JOIN fact_economic USING (country_code, year)
