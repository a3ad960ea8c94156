-- uses: current_facts, wide_panel
WITH merged AS (
    SELECT
        country_code,
        coalesce(kept.country_name, fed.country_name) AS country_name,
        year,
        coalesce(fed.gdp_per_capita_usd, kept.gdp_per_capita_usd) AS gdp_per_capita_usd,
        coalesce(fed.gdp_growth_pct, kept.gdp_growth_pct) AS gdp_growth_pct,
        coalesce(fed.life_expectancy, kept.life_expectancy) AS life_expectancy,
        coalesce(fed.school_enrollment_pct, kept.school_enrollment_pct) AS school_enrollment_pct,
        coalesce(fed.control_of_corruption, kept.control_of_corruption) AS control_of_corruption,
        coalesce(fed.trade_pct_gdp, kept.trade_pct_gdp) AS trade_pct_gdp
    FROM current_facts kept FULL JOIN wide_panel fed USING (country_code, year)
), earlier AS (
    SELECT * EXCLUDE (id) FROM current_facts
), different AS (
    FROM merged EXCEPT FROM earlier
)
SELECT *, 'unchanged' AS outcome FROM (FROM merged INTERSECT FROM earlier)
UNION ALL
SELECT *, 'updated' FROM different SEMI JOIN earlier USING (country_code, year)
UNION ALL
SELECT *, 'inserted' FROM different ANTI JOIN earlier USING (country_code, year)
