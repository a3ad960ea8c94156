-- uses: fitted_scores
SELECT
    region,
    year,
    count(*) FILTER (fit = 'facts') AS rows_before,
    avg(score) FILTER (fit = 'facts') AS avg_before,
    count(*) FILTER (fit <> 'facts') AS rows_after,
    avg(score) FILTER (fit <> 'facts') AS avg_after
FROM fitted_scores
WHERE fit IN ('facts', 'without control_of_corruption')
GROUP BY region, year
