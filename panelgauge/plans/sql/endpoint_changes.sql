-- The named countries that are scored in both the first and the last year.
-- uses: country_scores
WITH named AS (SELECT * FROM country_scores WHERE country_name IS NOT NULL)
SELECT
    country_code,
    early.country_name,
    early.region,
    early.year AS first_year,
    late.year AS last_year,
    early.score AS score_start,
    late.score AS score_end,
    (late.hundredths - early.hundredths) / 100 AS improvement
FROM named early JOIN named late USING (country_code)
WHERE early.year = (SELECT min(year) FROM named) AND late.year = (SELECT max(year) FROM named)
