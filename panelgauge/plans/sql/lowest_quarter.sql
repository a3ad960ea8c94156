-- The bottom quartile without its segments, which SQL can't state.
-- uses: latest_scores
SELECT
    country_code,
    country_name,
    region,
    score,
    quantile_cont(hundredths, 0.25) OVER () / 100 AS cutoff
FROM latest_scores
QUALIFY score <= cutoff
