"""Dashboard slicers, applied as a filter for one selection or as a join for a table of selections.

In both cases an empty list disables its filter, list entries match exactly, and a null attribute
fails any filter on it. Name search is a literal substring match that ignores case but not accents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.functions.numbers import sum_columns, to_hundredths
from panelgauge.functions.text import has_text
from panelgauge.operators.bitmaps import merge_entity_bitmaps, build_entity_bitmaps
from panelgauge.operators.substrings import NameIndex
from panelgauge.runtime import create_local_dataframe, materialize
from panelgauge.sources.tables import DASHBOARD_SELECTIONS

# Maps each list filter to its column, ordered from typically most selective to least selective.
LIST_FILTERS = {
    "country_names": "country_name",
    "slice_years": "year",
    "regions": "region",
    "income_levels": "income_level",
}

# Pre-aggregation grain: a selection with no name filter matches all of a cell's rows or none.
CELL_KEY = ("region", "income_level", "year")
MEASURE_COLUMNS = ("rows", "total")

MAX_BROADCAST_ENTRIES = 1_000_000
NUM_SALT_BUCKETS = 64

# Up to this many searches, evaluating each one on every row is cheaper than indexing the names.
MAX_UNINDEXED_SEARCHES = 8


@dataclass(frozen=True)
class Slicers:
    """Filter values for a single dashboard selection."""

    slice_years: Sequence[int] = ()
    regions: Sequence[str] = ()
    income_levels: Sequence[str] = ()
    country_names: Sequence[str] = ()
    name_search: str = ""

    def apply(self, scores: DataFrame) -> DataFrame:
        """Filter `scores` using literals, which allows predicate pushdown and partition pruning."""
        for filter_name, column in LIST_FILTERS.items():
            if selected_values := list(getattr(self, filter_name)):
                scores = scores.filter(F.col(column).isin(selected_values))
        if self.name_search:
            search_term = F.lower(F.lit(self.name_search))
            scores = scores.filter(F.lower("country_name").contains(search_term))
        return scores

    def as_selection(self, spark: SparkSession, selection_id: int = 1) -> DataFrame:
        """Convert these filters to a single-row selections table, which every measure accepts."""
        filter_values = [
            self.slice_years,
            self.regions,
            self.income_levels,
            self.country_names,
        ]
        row = (selection_id, *map(list, filter_values), self.name_search)
        return create_local_dataframe(spark, [row], DASHBOARD_SELECTIONS.ddl)


@dataclass(frozen=True)
class Selections:
    """A table of saved selections whose size is estimated once and reused across measures.

    When there are many name searches, `found` pairs each `search` with every matching `name`.
    """

    rows: DataFrame
    found: DataFrame | None
    is_small: bool

    @classmethod
    def of(cls, selections: SelectionsLike, scores: DataFrame) -> Selections:
        """Prepare the selections for the country names in `scores`, unless already prepared."""
        if isinstance(selections, Selections):
            return selections
        name_count, *other_counts = (
            F.greatest(F.size(name), F.lit(0)).cast("long") for name in LIST_FILTERS
        )

        def index_size_expr(match_count: Column) -> Column:
            # Each index entry also stores the residual filter lists.
            entry_size = sum_columns(other_counts) + 1
            return F.coalesce(
                F.sum((name_count + match_count + entry_size) * entry_size), F.lit(0)
            )

        index_size, search_count = selections.agg(
            index_size_expr(F.lit(0)), F.count_if(_has_name_search())
        ).collect()[0]
        search_matches = None
        if search_count > MAX_UNINDEXED_SEARCHES:
            name_index = NameIndex.build(scores, "country_name")
            search_matches = materialize(name_index.search(selections, "name_search"))
            match_counts = search_matches.groupBy(
                F.col("search").alias("name_search")
            ).count()
            selections_with_counts = selections.join(
                match_counts, "name_search", "left"
            )
            (index_size,) = selections_with_counts.agg(
                index_size_expr(F.coalesce("count", F.lit(0)))
            ).collect()[0]
        return cls(selections, search_matches, index_size <= MAX_BROADCAST_ENTRIES)

    def without(self, filter_name: str) -> Selections:
        """Return a copy of these selections with the given list filter cleared."""
        null_filter = F.lit(None).cast(self.rows.schema[filter_name].dataType)
        return replace(self, rows=self.rows.withColumn(filter_name, null_filter))

    def by_name(self) -> Selections:
        """Return the selections that have a country name list or a name search."""
        return replace(
            self,
            rows=self.rows.filter(_is_filter_set("country_names") | _has_name_search()),
        )

    def by_cell(self) -> Selections:
        """Return the selections that have no name filter (the complement of `by_name`)."""
        cell_selections = self.rows.filter(
            ~_is_filter_set("country_names") & ~_has_name_search()
        )
        return Selections(cell_selections, None, self.is_small)

    def index(self) -> DataFrame:
        """Explode each selection's most selective list filter, keeping its residual filters.

        A search's matches in `found` are treated as its list of country names.
        """
        if self.found is None:
            return _build_filter_entries(self.rows)
        uses_search_index = _has_name_search() & ~_is_filter_set("country_names")
        search_matches = self.rows.filter(uses_search_index).join(
            self.found, F.expr("name_search = search")
        )
        resolved = search_matches.withColumns(
            {"country_names": F.array("name"), "name_search": F.lit("")}
        )
        return _build_filter_entries(
            self.rows.filter(~uses_search_index).unionByName(
                resolved.drop("search", "name")
            )
        )


# Measures accept either a raw selections table or prepared `Selections`.
SelectionsLike = DataFrame | Selections


def matches_list_filter(filter_name: str) -> Column:
    """Return a predicate for whether a row joined to a selection passes the given list filter."""
    return ~_is_filter_set(filter_name) | F.array_contains(
        filter_name, F.col(LIST_FILTERS[filter_name])
    )


def cell_with(by: Sequence[str]) -> list[str]:
    """Return the cell key columns followed by the `by` columns, without duplicates."""
    return list(dict.fromkeys([*CELL_KEY, *by]))


def slice_rows(scores: DataFrame, selections: SelectionsLike) -> DataFrame:
    """Return each score row once per matching selection, tagged with its `selection_id`.

    Selections are indexed by the values of their most selective list filter, and each row probes
    the index with its name, year, region and income level. However many selections are saved, a row
    is only joined to those that list one of its values, those with no filter, and a few searches.
    """
    lookup_keys = [F.col(column).cast("string") for column in LIST_FILTERS.values()]
    probes = scores.withColumn("_lower_name", F.lower("country_name")).select(
        "*", F.posexplode(F.array(*lookup_keys, F.lit(""))).alias("_list", "_entry")
    )
    predicate = ~_has_name_search() | F.col("_lower_name").contains(
        F.col("name_search")
    )
    for filter_name in LIST_FILTERS:
        predicate &= matches_list_filter(filter_name)
    candidates = _join_on_filter_entries(probes, Selections.of(selections, scores))
    return candidates.filter(predicate).select("selection_id", *scores.columns)


def slice_cells(cells: DataFrame, selections: Selections) -> DataFrame:
    """Return each pre-aggregated row once per matching selection that has no name filter."""
    null_name_cells = cells.withColumn("country_name", F.lit(None).cast("string"))
    return slice_rows(null_name_cells, selections.by_cell()).drop("country_name")


def slice_preaggregated(
    detail_rows: DataFrame, cells: DataFrame, selections: SelectionsLike
) -> DataFrame:
    """Slice `detail_rows` for selections with a name filter, and pre-aggregated `cells` for the rest.

    The cost of slicing cells is independent of the number of countries.
    """
    prepared = Selections.of(selections, detail_rows)
    name_matches = slice_rows(detail_rows, prepared.by_name()).drop("country_name")
    return name_matches.unionByName(slice_cells(cells, prepared))


def slice_totals(
    scores: DataFrame, selections: SelectionsLike, by: Sequence[str]
) -> DataFrame:
    """Compute the row count (`rows`) and score sum in hundredths (`total`) per selection and group."""
    detail_rows = _select_measures(scores, by).drop("country_code")
    cells = detail_rows.groupBy(*cell_with(by)).agg(*_sum_exprs())
    return (
        slice_preaggregated(detail_rows, cells, selections)
        .groupBy("selection_id", *by)
        .agg(*_sum_exprs())
    )


def slice_counts(
    scores: DataFrame, selections: SelectionsLike, by: Sequence[str]
) -> DataFrame:
    """Compute the `slice_totals` measures plus the exact distinct country count (`entities`).

    Cells store bitmaps of their countries, so detail rows are not replicated for selections without
    a name filter, unless grouping by country name.
    """
    prepared = Selections.of(selections, scores)
    detail_rows = _select_measures(scores, by)
    group_cols = ["selection_id", *by]

    def aggregate_detail_rows(selection_subset: Selections) -> DataFrame:
        entity_count = F.count_distinct("country_code").alias("entities")
        return (
            slice_rows(detail_rows, selection_subset)
            .groupBy(*group_cols)
            .agg(*_sum_exprs(), entity_count)
        )

    if "country_name" in by:
        return aggregate_detail_rows(prepared)
    cells = build_entity_bitmaps(
        detail_rows, "country_code", cell_with(by), MEASURE_COLUMNS
    )
    return aggregate_detail_rows(prepared.by_name()).union(
        merge_entity_bitmaps(slice_cells(cells, prepared), group_cols, MEASURE_COLUMNS)
    )


def _select_measures(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    dimensions = cell_with([*by, "country_code", "country_name"])
    return scores.select(
        *dimensions,
        F.lit(1).alias("rows"),
        to_hundredths(F.col("score")).alias("total"),
    )


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURE_COLUMNS]


def _join_on_filter_entries(probes: DataFrame, selections: Selections) -> DataFrame:
    """Join to the filter index, broadcasting it if small or else salting the skewed non-name keys."""
    index = selections.index()
    join_keys = ["_list", "_entry"]
    if selections.is_small:
        return probes.join(F.broadcast(index), join_keys)
    salt_count = F.when(F.col("_list") == 0, 1).otherwise(NUM_SALT_BUCKETS)
    salted_probes = probes.withColumn(
        "_salt", F.pmod(F.hash(*probes.columns), salt_count)
    )
    replicated_index = index.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_probes.join(replicated_index, [*join_keys, "_salt"])


def _build_filter_entries(selections: DataFrame) -> DataFrame:
    filters = list(enumerate(LIST_FILTERS))
    most_selective = F.coalesce(
        *[F.when(_is_filter_set(name), i) for i, name in filters], F.lit(len(filters))
    )
    filter_values = F.array(
        *[F.col(name).cast("array<string>") for _, name in filters], F.array(F.lit(""))
    )
    residual_filters = {
        name: F.when(F.col("_list") != i, F.col(name)) for i, name in filters
    }
    return (
        selections.withColumn("_list", most_selective)
        .withColumn("_entries", F.array_distinct(F.get(filter_values, "_list")))
        .withColumns({**residual_filters, "name_search": F.lower("name_search")})
        .withColumn("_entry", F.explode_outer("_entries"))
        .drop("_entries")
    )


def _is_filter_set(filter_name: str) -> Column:
    return F.expr(f"{filter_name} IS NOT NULL AND size({filter_name}) > 0")


def _has_name_search() -> Column:
    return has_text(F.col("name_search"))
