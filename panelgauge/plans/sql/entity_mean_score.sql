-- uses: slice_panel
SELECT
    selection_id,
    country_name,
    count(*) AS row_count,
    count(DISTINCT country_code) AS countries,
    avg(score) AS mean_score
FROM slice_panel
GROUP BY ALL
