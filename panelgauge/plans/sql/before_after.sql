-- uses: most_improved, endpoint_changes
WITH stages AS (
    SELECT most_improved.*, first_year, last_year, unnest(['start', 'end']) AS stage
    FROM most_improved JOIN endpoint_changes USING (country_code)
)
SELECT
    country_code,
    stage,
    country_name,
    place,
    if(stage = 'start', first_year, last_year) AS year,
    if(stage = 'start', score_start, score_end) AS score,
    improvement,
    max(improvement) OVER () AS max_gain
FROM stages
