-- The leaders in output per head without their segments, which SQL can't state.
-- uses: latest_scores, clean_panel
WITH rounded AS (
    SELECT
        country_code,
        clean_panel.country_name,
        round_even(gdp_per_capita_usd, 0) AS gdp_per_capita_usd,
        score
    FROM latest_scores JOIN clean_panel USING (country_code, year)
    WHERE gdp_per_capita_usd IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY gdp_per_capita_usd DESC, country_code))::INT AS place, *
FROM rounded
QUALIFY place <= 30
