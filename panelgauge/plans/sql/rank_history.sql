-- uses: country_scores
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY year ORDER BY score DESC) AS global_rank,
        rank() OVER (PARTITION BY year, region ORDER BY score DESC) AS region_rank
    FROM country_scores
)
SELECT
    now.country_code,
    now.year,
    now.region,
    now.score,
    now.global_rank,
    now.region_rank,
    (now.hundredths - past.hundredths) / 100 AS score_change,
    past.global_rank - now.global_rank AS places_gained
FROM ranked now
LEFT JOIN ranked past ON past.country_code = now.country_code AND past.year = now.year - 1
