-- uses: fitted_scores, latest_scores
WITH compared AS (
    SELECT
        fit,
        abs(refit.hundredths - base.hundredths) / 100 AS shift,
        abs(
            rank() OVER (PARTITION BY fit ORDER BY refit.score DESC)
            - rank() OVER (PARTITION BY fit ORDER BY base.score DESC)
        ) AS rank_shift
    FROM fitted_scores refit JOIN latest_scores base USING (country_code, year)
)
SELECT
    feature AS left_out,
    count(shift) AS countries,
    avg(shift) AS mean_abs_shift,
    max(shift) AS max_abs_shift,
    avg(rank_shift) AS mean_rank_shift,
    max(rank_shift) AS max_rank_shift
FROM indicator_catalog LEFT JOIN compared ON fit = 'without ' || feature
WHERE is_core
GROUP BY feature
