-- uses: filled_cells, country_scores
WITH variables AS (
    SELECT country_code, year, feature, feature_order, display_label, filled AS value
    FROM filled_cells JOIN indicator_catalog USING (feature)
    WHERE fit = 'facts'
    UNION ALL
    SELECT country_code, year, 'score', 2147483647, 'Score', score FROM country_scores
)
SELECT
    x.feature AS row_feature,
    y.feature AS column_feature,
    x.display_label AS row_label,
    y.display_label AS column_label,
    count(x.value + y.value) AS pairs,
    CASE
        WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value)
    END AS r
FROM variables x JOIN variables y USING (country_code, year)
WHERE x.feature_order >= y.feature_order
GROUP BY ALL
