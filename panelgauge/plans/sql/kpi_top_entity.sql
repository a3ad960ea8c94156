-- uses: slice_panel
WITH best AS (
    SELECT *
    FROM slice_panel
    QUALIFY rank() OVER (PARTITION BY selection_id ORDER BY year DESC, score DESC) = 1
)
SELECT
    selection_id,
    year AS current_year,
    score AS top_score,
    count(score) AS tied_rows,
    min(country_name) FILTER (trim(country_name, ' ') <> '') AS top_country
FROM dashboard_selections LEFT JOIN best USING (selection_id)
GROUP BY ALL
