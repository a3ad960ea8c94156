-- The score table after a rescoring, without its segments, which SQL can't state.
-- uses: filled_panels, fitted_scores, current_facts
SELECT
    filled_panels.* EXCLUDE (fit, control_of_corruption),
    current_facts.control_of_corruption,
    region,
    income_level,
    score
FROM filled_panels
JOIN fitted_scores USING (fit, country_code, year)
JOIN current_facts USING (country_code, year)
WHERE fit = 'without control_of_corruption'
