"""Tests for physical plan properties that matter at scale but aren't visible in query results."""

import re
from types import SimpleNamespace

import pytest

from panelgauge import runtime
from panelgauge.economy import COUNTRIES
from panelgauge.errors import PanelError, TooManyRowsError
from panelgauge.operators import impute
from panelgauge.operators.movers import compute_endpoint_changes
from panelgauge.operators.periods import filter_latest_period
from panelgauge.operators.quantiles import compute_column_quantiles
from panelgauge.operators.ranking import with_rank
from panelgauge.plans import dashboard, deliveries, facts, scores
from panelgauge.reporting.slicers import Slicers
from panelgauge.sources.tables import FACT_ECONOMIC, read_input
from tests.support import assert_same_rows, count_jobs, get_executed_plan


def find_shuffles(df) -> list[str]:
    return re.findall(r"\bExchange (\w+)", get_executed_plan(df))


@pytest.mark.parametrize("query", [facts.current_facts, deliveries.wide_panel])
def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, awkward_dir, cluster_like, query
):
    df = query(spark, awkward_dir)
    assert find_shuffles(df) == ["hashpartitioning"]
    assert "partial_max" in get_executed_plan(df) and "Window" not in get_executed_plan(
        df
    )


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    scan = get_executed_plan(
        deliveries.approx_countries_tracked(spark, awkward_dir)
    ).split("FileScan")[1]
    assert "IsNotNull(country_code)" in scan.split("PushedFilters")[1]
    assert "country_name" not in scan and "fetched_at" not in scan


def test_page_json_is_parsed_once_despite_downstream_filter(spark, awkward_dir):
    plan = get_executed_plan(
        deliveries.parse_observations(spark, awkward_dir).filter("value > 0")
    )
    assert plan.count('["end",') == 1
    assert not any(
        "from_json" in line for line in plan.splitlines() if "Generate" not in line
    )


def test_scoring_with_fitted_model_is_a_projection(spark, awkward_dir, cluster_like):
    df = scores.composite_score(spark, awkward_dir)
    assert find_shuffles(df) == [] and not re.search(
        "Python|Arrow|Join", get_executed_plan(df)
    )


def test_slicers_use_equi_join(spark, awkward_dir, cluster_like):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_executed_plan(dashboard.slice_panel(spark, awkward_dir)),
    )


def test_feed_is_sorted_only_for_final_aggregation(spark, awkward_dir, cluster_like):
    assert (
        get_executed_plan(deliveries.latest_observations(spark, awkward_dir)).count(
            " Sort ["
        )
        == 2
    )


def test_imputed_panel_scans_prune_partitions_and_columns(spark, awkward_dir):
    scored = scores.score_countries(spark, awkward_dir)

    def get_scanned_years(df) -> list[str]:
        return sorted(
            re.findall(r"PartitionFilters: \[[^\]]*= (\d{4})\)", get_executed_plan(df))
        )

    assert get_scanned_years(scored.latest) == ["2023"]
    assert get_scanned_years(compute_endpoint_changes(scored.rows, COUNTRIES)) == [
        "2012",
        "2023",
    ]
    single_feature_plan = get_executed_plan(scored.rows.select("life_expectancy"))
    assert "ReadSchema: struct<life_expectancy:double>" in single_feature_plan


def test_bucket_count_scales_with_input_up_to_shuffle_partitions(spark):
    assert [
        runtime.estimate_bucket_count(spark.range(size))
        for size in (0, 200_000, 10**12)
    ] == [1, 2, 8]


def test_write_time_statistics_reduce_scans_without_changing_results(spark, sample_dir):
    prefilled = impute.prefill(facts.load_country_panel(spark, sample_dir), COUNTRIES)
    features, results = COUNTRIES.features, []
    jobs_with_stats = count_jobs(
        spark,
        lambda: results.append(impute.compute_global_medians(prefilled, features)),
    )
    jobs_without_stats = count_jobs(
        spark,
        lambda: results.append(
            compute_column_quantiles(prefilled.rows, features, [0.5])
        ),
    )
    assert list(results[0].values()) == [summary.quantiles[0] for summary in results[1]]
    assert 2 * jobs_with_stats <= jobs_without_stats

    scored = scores.score_countries(spark, sample_dir)
    assert count_jobs(spark, scored.changes) == 0
    assert (
        count_jobs(spark, lambda: compute_endpoint_changes(scored.rows, COUNTRIES)) > 0
    )
    assert_same_rows(scored.changes(), compute_endpoint_changes(scored.rows, COUNTRIES))


def test_ranked_rows_are_neither_shuffled_nor_sorted(spark, cluster_like):
    df = spark.range(1000).selectExpr("id", "id div 10 AS score")
    ranked_df = with_rank(df, "rank", "score")
    assert find_shuffles(ranked_df) == [] and "Sort" not in get_executed_plan(ranked_df)


def test_year_filters_prune_stored_partitions(spark, awkward_dir, warehouse):
    with warehouse.publishing() as draft:
        draft.replace({FACT_ECONOMIC: read_input(spark, awkward_dir, FACT_ECONOMIC)})
    stored_df = warehouse.read(FACT_ECONOMIC)
    for df in (
        filter_latest_period(stored_df, "year"),
        Slicers(slice_years=[2024]).apply(stored_df),
    ):
        assert re.search(r"PartitionFilters: \[[^\]]*2024", get_executed_plan(df))


def test_broadcast_and_collect_respect_row_limits(spark, cluster_like):
    df = spark.range(10)
    assert "Broadcast" in get_executed_plan(
        df.join(runtime.broadcast_if_small(df, 10), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(runtime.broadcast_if_small(df, 9), "id")
    )
    assert len(runtime.collect_bounded(df, 10, "rows")) == 10
    with pytest.raises(TooManyRowsError):
        runtime.collect_bounded(df, 9, "rows")


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert runtime.ensure_min_parallelism(df, "id") is df


def test_cluster_session_requires_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(PanelError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    session = SimpleNamespace(sparkContext=context, conf=conf)
    assert runtime.make_scratch_path(session, "calls").startswith(
        "hdfs:///shared/calls-"
    )
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(runtime.tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = runtime.get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert checkpoint_dirs == [shared_dir] and shared_dir.startswith(str(tmp_path))
