"""List the queries with SQL definitions and check the schemas of the rest on edge-case tables."""

import pytest

from panelgauge.jobs import (
    dashboard_data,
    history,
    ingest,
    maintenance,
    models,
    quarantine,
    report_pack,
)
from panelgauge.plans import customers, dashboard, deliveries, facts, reports, scores
from panelgauge.plans.registry import QUERIES as NAMED_QUERIES
from tests.support import assert_declared_columns

QUERIES = [
    deliveries.parse_entities,
    deliveries.parse_observations,
    deliveries.missing_pages,
    deliveries.latest_observations,
    deliveries.wide_panel,
    deliveries.available_features,
    deliveries.revision_history,
    facts.current_facts,
    facts.enrich_dimension,
    facts.key_check,
    facts.completeness,
    facts.coverage_gaps,
    facts.feature_profile,
    facts.imputation_audit,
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
    scores.score_contributions,
    scores.improvement_breakdown,
    reports.region_summary,
    reports.period_trend,
    reports.most_improved,
    reports.top_finishers,
    reports.rank_history,
    reports.regional_improvers,
    reports.score_distribution,
    reports.feature_correlations,
    dashboard.slice_panel,
    dashboard.kpi_cards,
    dashboard.kpi_period_change,
    dashboard.kpi_top_entity,
    dashboard.entity_mean_score,
    dashboard.score_bands,
    dashboard.sliced_trend,
    dashboard.before_after,
    dashboard.kpi_cube,
    customers.customer_year_panel,
    quarantine.response_audit,
    ingest.load_star_schema,
    maintenance.dimension_insert_ignore,
    maintenance.append_facts,
    maintenance.upsert_facts,
    models.apply_saved_model,
    report_pack.report_pack,
    reports.peer_benchmark,
    dashboard.ambiguous_names,
    dashboard_data.slicer_options,
    history.dimension_history,
]


@pytest.mark.parametrize(
    "query",
    [
        models.approx_median_fill,
        *(query for query in NAMED_QUERIES.values() if query not in QUERIES),
    ],
    ids=lambda query: query.__name__,
)
def test_query_without_sql_definition_matches_declared_schema(
    spark, awkward_dir, query
):
    assert_declared_columns(query.__name__, query(spark, awkward_dir))
