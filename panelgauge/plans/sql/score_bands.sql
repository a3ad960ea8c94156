-- uses: slice_panel
SELECT selection_id, (floor(score / 5) * 5)::INT AS band_start, count(*) AS row_count
FROM slice_panel
GROUP BY ALL
