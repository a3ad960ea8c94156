-- uses: country_scores
SELECT * FROM country_scores WHERE year = (SELECT max(year) FROM country_scores)
