-- uses: fitted_scores, country_scores
SELECT
    country_code,
    year,
    earlier.score AS score_before,
    later.score AS score_after,
    (later.hundredths - earlier.hundredths) / 100 AS drift
FROM fitted_scores earlier JOIN country_scores later USING (country_code, year)
WHERE fit = 'earlier'
