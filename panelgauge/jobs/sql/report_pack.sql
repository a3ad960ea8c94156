-- uses: latest_ranks, region_summary, period_trend, most_improved
-- uses: lowest_quarter, output_leaders, completeness
WITH totals(report, row_count, total) AS (
    SELECT 'latest_ranking', count(*), sum(global_rank) FROM latest_ranks
    UNION ALL SELECT 'region_summary', count(*), sum(num_countries) FROM region_summary
    UNION ALL SELECT 'period_trend', count(*), sum(countries_tracked) FROM period_trend
    UNION ALL SELECT 'segment_summary', 5, count(*) FROM latest_ranks
    UNION ALL SELECT 'most_improved', count(*), sum(improvement) FROM most_improved
    UNION ALL SELECT 'bottom_quartile', count(*), sum(score) FROM lowest_quarter
    UNION ALL SELECT 'feature_leaders', count(*), sum(gdp_per_capita_usd) FROM output_leaders
    UNION ALL SELECT 'completeness', count(*), sum(total_rows) FROM completeness
)
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM totals
