"""Measures for the dashboard's KPI cards and charts, computed for every saved selection.

The cards can also be grouped by country attributes, such as region, using the `by` argument.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.economy import SEGMENT_NAMES
from panelgauge.functions.numbers import exact_mean, to_hundredths, rounded_quotient
from panelgauge.operators.keys import keep_last_per_key
from panelgauge.operators.periods import lag_one_period
from panelgauge.reporting.charts import segment_colour_expr
from panelgauge.reporting.slicers import (
    LIST_FILTERS,
    SelectionsLike,
    Selections,
    cell_with,
    matches_list_filter,
    slice_counts,
    slice_preaggregated,
    slice_rows,
    slice_totals,
)
from panelgauge.runtime import broadcast_if_small

BAND_WIDTH = 5
MAX_BROADCAST_TOP_SCORES = 1_000_000

# List filters that the dashboard displays as slicers.
SLICER_OPTION_FILTERS = ("slice_years", "regions", "country_names")

# Column names for the stacked bar chart, indexed by segment id.
SEGMENT_HEADINGS = ("fragile", "developing", "transition", "emerging", "high_income")


def cards(
    scores: DataFrame, selections: SelectionsLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, distinct country count and rounded mean score per selection."""
    selections = Selections.of(selections, scores)
    metrics = slice_counts(scores, selections, by).select(
        "selection_id",
        *by,
        F.col("rows").alias("row_count"),
        F.col("entities").alias("countries_tracked"),
        rounded_quotient(F.col("total"), F.col("rows"), ties_to_even=False).alias(
            "avg_score"
        ),
    )
    return _include_empty_selections(
        selections, metrics, zeros=["row_count", "countries_tracked"]
    )


def period_change(
    scores: DataFrame, selections: SelectionsLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the year-over-year change in mean score for each selection's latest year.

    The previous year is subject to every filter except the year filter, which is thus applied last.
    """
    selections = Selections.of(selections, scores)
    all_year_selections = selections.without("slice_years")
    yearly_means = _compute_yearly_means(
        slice_totals(scores, all_year_selections, [*by, "year"]), ["selection_id", *by]
    )
    selected_means = (
        yearly_means.join(
            selections.rows.select("selection_id", "slice_years"), "selection_id"
        )
        .filter(matches_list_filter("slice_years"))
        .select(
            "selection_id", *by, "year", "avg_current", "avg_previous", "score_change"
        )
    )
    latest_means = keep_last_per_key(selected_means, ["selection_id", *by], ["year"])
    return _include_empty_selections(
        selections, latest_means.withColumnRenamed("year", "current_year")
    )


def top_entity(
    scores: DataFrame, selections: SelectionsLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top-scoring country and tied row count for each selection's latest year."""
    selections = Selections.of(selections, scores)
    cell_cols = cell_with(by)
    tie_cols = F.lit(1).alias("tied_rows"), _display_name_expr().alias("top_country")
    detail_rows = scores.select(*cell_cols, "score", *tie_cols, "country_name")
    top_scores = _get_latest_top_score(
        slice_preaggregated(
            detail_rows, _get_latest_top_score(detail_rows, cell_cols), selections
        ),
        ["selection_id", *by],
    )
    renamed = top_scores.withColumnsRenamed(
        {"year": "current_year", "score": "top_score"}
    )
    return _include_empty_selections(selections, renamed, zeros=["tied_rows"])


def compute_cards_by_attribute(
    scores: DataFrame, selections: SelectionsLike, attributes: Sequence[str]
) -> DataFrame:
    """Compute all four cards per selection and value of each attribute, omitting empty groups."""
    groups = [
        F.struct(F.lit(name).alias("split_by"), F.col(name).alias("group_value"))
        for name in attributes
    ]
    exploded = scores.withColumn("group", F.explode(F.array(*groups)))
    selections = Selections.of(selections, scores)
    join_keys = ["selection_id", "group"]
    score_changes = period_change(exploded, selections, ["group"]).select(
        *join_keys, "score_change"
    )
    return (
        cards(exploded, selections, ["group"])
        .join(top_entity(exploded, selections, ["group"]), join_keys)
        .join(score_changes, join_keys)
        .select(
            "selection_id",
            "group.*",
            "row_count",
            "countries_tracked",
            "avg_score",
            "current_year",
            "score_change",
            "top_score",
            "top_country",
        )
    )


def get_slicer_options(scores: DataFrame, selections: SelectionsLike) -> DataFrame:
    """Return each slicer's available values and their counts, given a selection's other filters.

    A `selected` value is still returned, with counts of 0, if those filters exclude all its rows.
    """
    selections, group_cols = Selections.of(selections, scores), [
        "selection_id",
        "slicer",
        "option_value",
    ]

    def build_options(filter_name: str) -> DataFrame:
        column = LIST_FILTERS[filter_name]
        option_cols = "selection_id", F.lit(column), F.col(column).cast("string")
        available = slice_counts(scores, selections.without(filter_name), [column])
        selected = selections.rows.withColumn(
            column, F.explode(F.array_compact(filter_name))
        )
        return available.select(*option_cols, "rows", "entities", F.lit(False)).union(
            selected.select(*option_cols, F.lit(0), F.lit(0), F.lit(True))
        )

    value_cols = ["row_count", "countries", "selected"]
    all_options = reduce(
        DataFrame.union, map(build_options, SLICER_OPTION_FILTERS)
    ).toDF(*group_cols, *value_cols)
    return all_options.groupBy(*group_cols).agg(
        *[F.max(name).alias(name) for name in value_cols]
    )


def compute_yearly_cards(scores: DataFrame) -> DataFrame:
    """Compute the four KPI cards for each year, as if only that year were selected."""
    top_scores = scores.groupBy("year").agg(F.max("score").alias("score"))
    totals = scores.groupBy("year").agg(
        F.count("*").alias("rows"), F.sum(to_hundredths(F.col("score"))).alias("total")
    )
    avg_score = rounded_quotient(F.col("total"), F.col("rows"), ties_to_even=False)
    return (
        _compute_yearly_means(totals, [])
        .join(_count_tied_rows(scores, top_scores), "year")
        .select(
            "year",
            avg_score.alias("avg_score"),
            F.col("rows").alias("countries_tracked"),
            "score_change",
            "top_country",
        )
    )


def entity_means(scores: DataFrame, selections: SelectionsLike) -> DataFrame:
    """Compute the mean score per country name for the map, combining codes that share a name."""
    return (
        slice_rows(scores, selections)
        .groupBy("selection_id", "country_name")
        .agg(
            _row_count_expr(),
            F.count_distinct("country_code").alias("countries"),
            _mean_score_expr(),
        )
    )


def country_lines(scores: DataFrame, selections: SelectionsLike) -> DataFrame:
    """Return the score rows matching each selection, for the per-country trend lines."""
    return slice_rows(scores, selections).select(
        "selection_id",
        "country_code",
        "year",
        "country_name",
        "region",
        "income_level",
        "score",
    )


def score_bands(
    scores: DataFrame, selections: SelectionsLike, width: int = BAND_WIDTH
) -> DataFrame:
    """Count rows per score band. Each band's lower bound is inclusive."""
    band_start = (F.floor(F.col("score") / width) * width).cast("int")
    totals = slice_totals(
        scores.withColumn("band_start", band_start), selections, ["band_start"]
    )
    return totals.select("selection_id", "band_start", F.col("rows").alias("row_count"))


def trend(scores: DataFrame, selections: SelectionsLike) -> DataFrame:
    """Compute the mean score for each selected year that has data."""
    return slice_totals(scores, selections, ["year"]).select(
        "selection_id",
        "year",
        _mean_from_totals_expr(),
        F.col("rows").alias("row_count"),
    )


def segment_counts(scores: DataFrame, selections: SelectionsLike) -> DataFrame:
    """Compute row count and mean score per segment (including null) for the donut and bar charts."""
    selections = Selections.of(selections, scores)
    indexed_scores = scores.withColumn(
        "slot", F.coalesce("segment_id", F.lit(len(SEGMENT_NAMES)))
    )
    metrics = slice_totals(indexed_scores, selections, ["slot"]).select(
        "selection_id",
        "slot",
        F.col("rows").alias("row_count"),
        _mean_from_totals_expr(),
    )
    segment_names = F.posexplode(F.lit([*SEGMENT_NAMES, None])).alias(
        "slot", "segment_name"
    )
    selection_window = Window.partitionBy("selection_id")
    segmented_count = F.when(F.isnotnull("segment_name"), F.col("row_count"))
    return (
        selections.rows.select("selection_id", segment_names)
        .join(metrics, ["selection_id", "slot"], "left")
        .fillna({"row_count": 0})
        .withColumn("selection_rows", F.sum("row_count").over(selection_window))
        .withColumn("segmented_rows", F.sum(segmented_count).over(selection_window))
        .drop("slot")
    )


def tier_by_segment(scores: DataFrame, selections: SelectionsLike) -> DataFrame:
    """Count rows per income level, pivoted by segment, for the stacked bar chart."""

    def segment_count_expr(segment_id: int | None) -> Column:
        return F.sum(
            F.when(F.col("segment_id").eqNullSafe(segment_id), F.col("rows")).otherwise(
                0
            )
        )

    return (
        slice_totals(scores, selections, ["income_level", "segment_id"])
        .groupBy("selection_id", "income_level")
        .agg(
            *[
                segment_count_expr(segment_id).alias(name)
                for segment_id, name in enumerate(SEGMENT_HEADINGS)
            ],
            segment_count_expr(None).alias("unsegmented"),
            F.sum("rows").alias("total_rows"),
        )
    )


def scatter(
    scores: DataFrame, selections: SelectionsLike, feature: str = "gdp_per_capita_usd"
) -> DataFrame:
    """Return one scatter point per selected row: imputed feature vs. score, coloured by segment."""
    return slice_rows(scores.filter(F.isnotnull(feature)), selections).select(
        "selection_id",
        "country_code",
        "year",
        feature,
        "score",
        "segment_name",
        segment_colour_expr(),
    )


def build_before_after_bars(movers: DataFrame) -> DataFrame:
    """Unpivot `get_top_movers` output into start and end bars, adding the overall maximum gain."""

    def stage_expr(name: str) -> Column:
        year = F.col(f"period_{name}")
        score = F.col(f"score_{name}")
        return F.struct(
            F.lit(name).alias("stage"), year.alias("year"), score.alias("score")
        )

    output_cols = [
        "country_code",
        "stage",
        "country_name",
        "place",
        "year",
        "score",
        "improvement",
    ]
    return (
        movers.withColumn("max_gain", F.max("improvement").over(Window.partitionBy()))
        .select("*", F.inline(F.array(stage_expr("start"), stage_expr("end"))))
        .select(*output_cols, "max_gain")
    )


def cube(scores: DataFrame) -> DataFrame:
    """Compute measures for every combination of year, region and income level, with all subtotals.

    The cube is built from pre-aggregated cells to avoid expanding every input row eight times.
    Distinct country counts are additive too: a country has one row per year and a single region and
    income level, so totals across years count only its first row.
    """
    dimensions = ["year", "region", "income_level"]
    first_year = F.min("year").over(Window.partitionBy("country_code"))
    cells = (
        scores.withColumn("is_first", F.col("year") == first_year)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_first").alias("newcomers"),
            F.sum(to_hundredths(F.col("score"))).alias("total"),
            F.min("score").alias("low"),
            F.max("score").alias("high"),
        )
    )
    grouping_flags = dict(zip(["by_year", "by_region", "by_income"], dimensions))
    aggregated = cells.cube(*dimensions).agg(
        *[(F.grouping(name) == 0).alias(flag) for flag, name in grouping_flags.items()],
        F.sum("rows").alias("row_count"),
        F.sum("newcomers").alias("newcomers"),
        F.sum("total").alias("total"),
        F.min("low").alias("min_score"),
        F.max("high").alias("max_score"),
    )
    country_count = F.when(F.col("by_year"), F.col("row_count")).otherwise(
        F.col("newcomers")
    )
    return aggregated.select(
        *grouping_flags,
        *dimensions,
        "row_count",
        country_count.alias("countries_tracked"),
        (F.col("total") / (F.col("row_count") * 100)).alias("mean_score"),
        "min_score",
        "max_score",
    )


def _row_count_expr() -> Column:
    return F.count("*").alias("row_count")


def _mean_score_expr() -> Column:
    return exact_mean(F.col("score")).alias("mean_score")


def _mean_from_totals_expr() -> Column:
    return (F.col("total") / (F.col("rows") * 100)).alias("mean_score")


def _include_empty_selections(
    selections: Selections, metrics: DataFrame, zeros: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each selection with no matches, filling nulls in the `zeros` columns with 0."""
    joined = selections.rows.select("selection_id").join(
        metrics, "selection_id", "left"
    )
    return joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in zeros})


def _compute_yearly_means(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each year's mean score, the previous year's mean, and their rounded difference."""
    totals = totals.withColumn("total", F.col("total").cast("decimal(18)"))
    total, count = F.col("total"), F.col("rows")
    previous_total = F.col("total_before")
    previous_count = F.col("rows_before")
    score_change = rounded_quotient(
        total * previous_count - previous_total * count,
        count.cast("decimal(18)") * previous_count,
        ties_to_even=False,
    )
    return totals.withColumns(
        {
            f"{name}_before": lag_one_period(name, by, "year")
            for name in ("total", "rows")
        }
    ).withColumns(
        {
            "avg_current": total.cast("double") / (count * 100),
            "avg_previous": previous_total.cast("double") / (previous_count * 100),
            "score_change": score_change,
        }
    )


def _get_latest_top_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the top score in each group's latest year, with `tied_rows` and `top_country`."""
    ties = df.groupBy(*dict.fromkeys([*by, "year", "score"])).agg(
        F.sum("tied_rows").alias("tied_rows"), F.min("top_country").alias("top_country")
    )
    return keep_last_per_key(ties, by, ["year", "score"])


def _display_name_expr() -> Column:
    return F.when(F.trim("country_name") != "", F.col("country_name"))


def _count_tied_rows(df: DataFrame, top_scores: DataFrame) -> DataFrame:
    """Count the rows tied at each top score and return their first non-blank name in sort order."""
    # Join on a struct so that the comparison is null-safe.
    join_key = F.struct(*top_scores.columns)
    top_keys = broadcast_if_small(
        top_scores.select(join_key.alias("_top")), MAX_BROADCAST_TOP_SCORES
    )
    return (
        df.join(top_keys, join_key == F.col("_top"), "left_semi")
        .groupBy(*top_scores.columns)
        .agg(
            F.count("*").alias("tied_rows"),
            F.min(_display_name_expr()).alias("top_country"),
        )
    )
