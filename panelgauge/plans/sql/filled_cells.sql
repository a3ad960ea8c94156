-- Empty rows dropped, gaps filled in two steps, and every feature scaled.
-- uses: fit_inputs
WITH kept AS (
    SELECT * FROM fit_inputs QUALIFY count(value) OVER (PARTITION BY fit, country_code, year) > 0
), from_history AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY fit, country_code, feature)) AS known
    FROM kept
), overall AS (
    SELECT fit, feature, median(known) AS overall_median, min(known) AS low, max(known) AS high
    FROM from_history
    GROUP BY ALL
)
SELECT
    *,
    coalesce(known, overall_median) AS filled,
    CASE WHEN low < high THEN (filled - low) / (high - low) WHEN low = high THEN 0 END AS scaled
FROM from_history JOIN overall USING (fit, feature)
