-- The scores and movers after a whole run, without the segments, which SQL can't state.
-- uses: fitted_scores, first_listings
WITH scores AS (
    SELECT * FROM fitted_scores WHERE fit = 'loaded and rescored'
), named AS (
    SELECT * FROM scores WHERE country_name IS NOT NULL
), movers AS (
    SELECT country_code, (late.hundredths - early.hundredths) / 100 AS improvement
    FROM named early JOIN named late USING (country_code)
    WHERE early.year = (SELECT min(year) FROM named) AND late.year = (SELECT max(year) FROM named)
    ORDER BY improvement DESC, country_code
    LIMIT 10
)
SELECT country_code, year, first_listings.region, score, improvement
FROM scores
LEFT JOIN movers USING (country_code)
LEFT JOIN first_listings ON code = country_code
