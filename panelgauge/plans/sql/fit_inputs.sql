-- The panels that scores are fitted on, in long form. Every later step treats each `fit` alone.
-- uses: fact_cells, latest_observations, load_star_schema
WITH loaded AS (
    SELECT country_code, country_name, year, feature, value
    FROM load_star_schema
    UNPIVOT INCLUDE NULLS (
        value FOR feature
        IN (COLUMNS(* EXCLUDE (id, country_code, country_name, year, in_dimension)))
    )
), catalogued AS (
    SELECT * FROM latest_observations JOIN indicator_catalog USING (indicator_code)
), feed_grid AS (
    SELECT country_code, year, unnest((SELECT list(feature) FROM indicator_catalog)) AS feature
    FROM (SELECT DISTINCT country_code, year FROM catalogued)
), leaving_out AS (
    SELECT unnest((SELECT list(DISTINCT feature) FROM fact_cells)) AS left_out, * FROM fact_cells
)
SELECT 'facts' AS fit, * FROM fact_cells
UNION ALL
SELECT 'without ' || left_out, * EXCLUDE (left_out) FROM leaving_out WHERE feature <> left_out
UNION ALL
SELECT 'listed', * FROM fact_cells WHERE country_code IN (SELECT code FROM dim_country)
UNION ALL
SELECT 'earlier', * FROM fact_cells
WHERE year < (SELECT max(year) FROM fact_cells WHERE value IS NOT NULL)
UNION ALL
SELECT 'feed', country_code, NULL, year, feature, value
FROM feed_grid LEFT JOIN catalogued USING (country_code, year, feature)
UNION ALL
SELECT 'loaded', * FROM loaded
UNION ALL
SELECT 'loaded and rescored', * FROM loaded WHERE feature <> 'control_of_corruption'
