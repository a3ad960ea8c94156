-- uses: country_scores
SELECT
    grouping(year) = 0 AS by_year,
    grouping(region) = 0 AS by_region,
    grouping(income_level) = 0 AS by_income,
    year,
    region,
    income_level,
    count(*) AS row_count,
    count(DISTINCT country_code) AS countries_tracked,
    avg(score) AS mean_score,
    min(score) AS min_score,
    max(score) AS max_score
FROM country_scores
GROUP BY CUBE (year, region, income_level)
