-- The latest ranking without its segments, which SQL can't state.
-- uses: latest_scores
SELECT
    country_code,
    country_name,
    region,
    income_level,
    score,
    rank() OVER (ORDER BY score DESC) AS global_rank
FROM latest_scores
