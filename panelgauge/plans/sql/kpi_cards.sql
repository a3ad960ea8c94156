-- uses: selected_rows
SELECT
    selection_id,
    count(score) AS row_count,
    count(DISTINCT country_code) AS countries_tracked,
    round(sum(hundredths)::DOUBLE / count(score)) / 100 AS avg_score
FROM dashboard_selections LEFT JOIN (FROM selected_rows WHERE in_years) USING (selection_id)
GROUP BY selection_id
