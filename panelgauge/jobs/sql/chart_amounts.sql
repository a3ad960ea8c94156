-- The items of the four charts that don't depend on the segments.
-- uses: score_distribution, most_improved, period_trend, feature_correlations
SELECT 'distribution' AS chart, bin::VARCHAR AS item, row_count::DOUBLE AS amount
FROM score_distribution
UNION ALL SELECT DISTINCT 'distribution', 'median', median_score FROM score_distribution
UNION ALL SELECT 'improvers', country_code, improvement FROM most_improved
UNION ALL SELECT 'trend', year::VARCHAR, mean_score FROM period_trend
UNION ALL SELECT 'correlation', row_feature || '/' || column_feature, r FROM feature_correlations
