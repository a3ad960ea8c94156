-- uses: fitted_scores
SELECT country_code, year, score, features_used, features_present
FROM fitted_scores
WHERE fit = 'feed'
