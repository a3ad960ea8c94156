-- uses: latest_observations
SELECT
    feature,
    feature_order,
    count(value) AS value_count,
    count(DISTINCT country_code) AS countries,
    min(year) AS first_year,
    max(year) AS last_year,
    count(value) > 0 AS available
FROM indicator_catalog LEFT JOIN latest_observations USING (indicator_code)
GROUP BY feature, feature_order
