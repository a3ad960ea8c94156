-- uses: country_scores
SELECT
    year,
    avg(score) AS mean_score,
    round_even(sum(hundredths)::DOUBLE / count(*), 0) / 100 AS avg_score,
    count(DISTINCT country_code) AS countries_tracked
FROM country_scores
GROUP BY year
