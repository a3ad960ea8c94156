"""Registry mapping query names to functions for the CLI."""

from panelgauge.plans import (
    customers,
    dashboard,
    deliveries,
    facts,
    reports,
    scores,
    segments,
)

QUERIES = {
    query.__name__: query
    for query in (
        deliveries.missing_pages,
        deliveries.parse_entities,
        deliveries.parse_observations,
        deliveries.latest_observations,
        deliveries.wide_panel,
        deliveries.available_features,
        deliveries.revision_history,
        deliveries.approx_feed_quantiles,
        deliveries.approx_countries_tracked,
        facts.current_facts,
        facts.key_check,
        facts.enrich_dimension,
        facts.coverage_gaps,
        facts.feature_profile,
        facts.completeness,
        facts.imputation_audit,
        facts.imputation_backtest,
        facts.approx_feature_standing,
        facts.feature_outliers,
        facts.feed_reconciliation,
        facts.unlisted_codes,
        facts.dimension_drift,
        scores.clean_panel,
        scores.minmax_scale,
        scores.pca_components,
        scores.pca_weights,
        scores.composite_score,
        scores.known_entities_score,
        scores.catalog_score,
        scores.feature_sensitivity,
        scores.refit_drift,
        scores.regional_weights,
        scores.score_contributions,
        scores.improvement_breakdown,
        segments.ordered_segments,
        segments.segment_centres,
        segments.scaled_segments,
        segments.reproducible_segments,
        segments.segment_count_sweep,
        segments.segment_migration,
        segments.segment_summary,
        segments.segment_shares,
        segments.segment_silhouettes,
        segments.segment_consensus,
        reports.most_improved,
        reports.top_finishers,
        reports.latest_ranking,
        reports.region_summary,
        reports.period_trend,
        reports.bottom_quartile,
        reports.feature_leaders,
        reports.score_distribution,
        reports.feature_correlations,
        reports.rank_history,
        reports.regional_improvers,
        reports.peer_benchmark,
        dashboard.before_after,
        dashboard.slice_panel,
        dashboard.kpi_cards,
        dashboard.kpi_period_change,
        dashboard.kpi_top_entity,
        dashboard.entity_mean_score,
        dashboard.score_bands,
        dashboard.sliced_trend,
        dashboard.segment_counts,
        dashboard.tier_by_segment,
        dashboard.feature_vs_score,
        dashboard.kpi_cube,
        dashboard.ambiguous_names,
        customers.customer_year_panel,
        customers.customer_panel_ranking,
    )
}
