-- uses: most_improved, endpoint_changes, filled_cells, fitted_weights
SELECT
    place,
    country_code,
    feature,
    max(scaled * weight * 100) FILTER (year = first_year) AS points_start,
    max(scaled * weight * 100) FILTER (year = last_year) AS points_end,
    points_end - points_start AS points_gained
FROM most_improved
JOIN endpoint_changes USING (country_code)
JOIN filled_cells USING (country_code)
JOIN fitted_weights USING (fit, feature)
WHERE fit = 'facts'
GROUP BY place, country_code, feature
