-- uses: country_scores
SELECT country_code, country_name, year, score FROM country_scores
