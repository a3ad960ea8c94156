-- uses: slice_panel
SELECT selection_id, year, avg(score) AS mean_score, count(*) AS row_count
FROM slice_panel
GROUP BY ALL
