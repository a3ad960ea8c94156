-- uses: fitted_scores
SELECT * EXCLUDE (fit) FROM fitted_scores WHERE fit = 'facts'
