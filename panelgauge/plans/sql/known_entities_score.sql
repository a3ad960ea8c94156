-- uses: fitted_scores, country_scores
SELECT
    country_code,
    year,
    listed.score,
    everyone.score AS score_all,
    (listed.hundredths - everyone.hundredths) / 100 AS shift
FROM fitted_scores listed JOIN country_scores everyone USING (country_code, year)
WHERE fit = 'listed'
