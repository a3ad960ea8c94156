-- uses: country_scores, most_improved
WITH marked AS (
    SELECT *, score = max(score) OVER (PARTITION BY year) AS is_top FROM country_scores
), yearly AS (
    SELECT
        year,
        sum(hundredths) AS total,
        count(DISTINCT country_code) AS n,
        min(country_name) FILTER (is_top AND trim(country_name, ' ') <> '') AS top_country,
        count(*) FILTER (NOT in_dimension) AS unmatched_rows
    FROM marked
    GROUP BY year
)
SELECT
    now.year,
    round(now.total / now.n) / 100 AS avg_score,
    now.n AS countries_tracked,
    round((now.total * past.n - past.total * now.n) / (now.n * past.n)) / 100 + 0 AS score_change,
    now.top_country,
    (SELECT max(improvement) FROM most_improved) AS max_gain,
    now.unmatched_rows
FROM yearly now LEFT JOIN yearly past ON past.year = now.year - 1
