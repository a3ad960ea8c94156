-- uses: latest_scores
SELECT
    region,
    round_even(sum(hundredths)::DOUBLE / count(*), 0) / 100 AS avg_score,
    min(score) AS min_score,
    max(score) AS max_score,
    count(DISTINCT country_code) AS num_countries
FROM latest_scores
GROUP BY region
