"""Exact quantiles for series of any length, without sorting or shuffling the values.

Spark's `percentile` holds every distinct value of a series in one task. This module instead builds
a log-scale histogram in a first scan to locate the cell (bin) containing each target rank. Each
further scan refines only those cells, until each contains one distinct value. Only cell counts are
shuffled, and their number is bounded by the grid rather than the data size. An initial cell spans
fewer than 2**48 doubles, so about four refinements suffice for any input; one or two are typical.

If a sketch has already bracketed a quantile, the first scan also subdivides that bracket, saving
one scan. A bracket that misses the quantile loses this saving but does not affect the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelgauge.functions.text import quoted
from panelgauge.runtime import broadcast_if_small, create_local_dataframe, materialize

CELLS_PER_LOG_UNIT = 64
PARTS_PER_SPLIT = 4096

# With many series, each cell gets fewer subcells so that a scan returns about this many in total.
PARTS_PER_SCAN = 2**20
MAX_BROADCAST_CELLS = 1_000_000

# A sketch has a relative rank error of at most 1 / SKETCH_ACCURACY and uses a few KB per task.
SKETCH_ACCURACY = 100


@dataclass(frozen=True)
class Bracket:
    """A range expected to contain a quantile, with at most about `size` distinct values."""

    start: float
    stop: float
    size: int

    @classmethod
    def of(cls, sketch: Row) -> Bracket:
        """Build a bracket from a `sketch_median` result."""
        return cls(*sketch.ends, math.ceil(sketch.values * 5 / SKETCH_ACCURACY))


def sketch_median(column: str) -> Column:
    """Return an aggregate of the non-null count (`values`) and bounds on the median (`ends`)."""
    name = quoted(column)
    margin = 1.5 / SKETCH_ACCURACY
    bounds = f"approx_percentile({name}, array({0.5 - margin}D, {0.5 + margin}D), {SKETCH_ACCURACY})"
    return F.expr(f"named_struct('values', count({name}), 'ends', {bounds})")


@dataclass(frozen=True)
class Distribution:
    """The count, minimum and maximum of a series, and its quantiles in the requested order."""

    count: int
    low: float
    high: float
    quantiles: tuple[float, ...]


@dataclass(frozen=True)
class _HistogramCell:
    """A bin of `count` values in [`low`, `high`]; `below` counts the series' smaller values."""

    series: Hashable
    low: float
    high: float
    count: int
    below: int


@dataclass(frozen=True)
class _Histogram:
    """Non-empty cells in ascending order, with their cumulative counts."""

    lows: np.ndarray
    highs: np.ndarray
    running: np.ndarray

    def cell_with(self, rank: int, series: Hashable, below: int = 0) -> _HistogramCell:
        index = int(np.searchsorted(self.running, rank - below, side="right"))
        preceding_count = int(self.running[index - 1]) if index else 0
        count = int(self.running[index]) - preceding_count
        low = float(self.lows[index])
        high = float(self.highs[index])
        return _HistogramCell(series, low, high, count, below + preceding_count)


def compute_column_quantiles(
    rows: DataFrame,
    columns: Sequence[Column | str],
    probabilities: Sequence[float],
    brackets: Sequence[Bracket] = (),
) -> list[Distribution | None]:
    """Return the distribution of each double column, or None if it has no non-null values."""
    values = rows.select(F.posexplode(F.array(*columns)).alias("series", "value"))
    distributions = compute_series_quantiles(
        values, probabilities, dict(enumerate(brackets))
    )
    return [distributions.get(index) for index in range(len(columns))]


def compute_series_quantiles(
    values: DataFrame,
    probabilities: Sequence[float],
    brackets: Mapping[int, Bracket] | None = None,
) -> dict[Hashable, Distribution]:
    """Return the distribution of the finite `value`s of each non-null `series`, ignoring nulls.

    Quantile p is linearly interpolated at position p * (n - 1). The number of series must be fixed
    by the code; use `build_quantile_table` for an unbounded number. `values` is scanned several
    times, so it should be stored or materialized. `brackets` requires series numbered from 0.
    """
    values = values.dropna(subset="value")
    histograms = _build_initial_histograms(values, brackets)

    positions = {
        series: [
            probability * (int(histogram.running[-1]) - 1)
            for probability in probabilities
        ]
        for series, histogram in histograms.items()
    }
    cells = {
        (series, rank): histograms[series].cell_with(rank, series)
        for series, series_positions in positions.items()
        for position in series_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := list(
        dict.fromkeys(cell for cell in cells.values() if cell.low < cell.high)
    ):
        refined = _split(values, unresolved)
        for (series, rank), cell in cells.items():
            if cell in refined:
                cells[series, rank] = refined[cell].cell_with(rank, series, cell.below)

    def interpolate(series: Hashable, position: float) -> float:
        lower = cells[series, math.floor(position)].low
        upper = cells[series, math.ceil(position)].low
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return {
        series: Distribution(
            count=int(histogram.running[-1]),
            low=float(histogram.lows[0]),
            high=float(histogram.highs[-1]),
            quantiles=tuple(
                interpolate(series, position) for position in positions[series]
            ),
        )
        for series, histogram in histograms.items()
    }


def build_quantile_table(
    values: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per `series` with a `quantiles` array, without collecting to the driver.

    Works like `compute_series_quantiles`, but tracks the cells containing the target ranks in a
    DataFrame. Each window partition is bounded by the grid size.
    """
    values = values.select("series", "value").dropna()
    aggs = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    ]
    positions = [probability * (F.col("total") - 1) for probability in probabilities]
    ranks = F.array(
        *[to_rank(pos) for pos in positions for to_rank in (F.floor, F.ceil)]
    )
    below, size = F.col("below"), F.col("size")
    ranks_in_cell = F.array_distinct(
        F.filter(ranks, lambda r: r.between(below, below + size - 1))
    )

    def select_target_cells(histogram: DataFrame, *cell: str) -> DataFrame:
        offset = F.sum("n").over(Window.partitionBy(*cell).orderBy("low")) - F.col("n")
        with_offsets = histogram.select(
            "series", "total", below + offset, "low", "high", "n"
        )
        renamed = with_offsets.toDF("series", "total", "below", "start", "stop", "size")
        return renamed.where(F.size(ranks_in_cell) > 0)

    coarse = values.groupBy("series", *_grid_cell_exprs()).agg(*aggs)
    total = F.sum("n").over(Window.partitionBy("series"))
    cells = materialize(
        select_target_cells(
            coarse.withColumns({"total": total, "below": F.lit(0)}), "series"
        )
    )
    while not (unresolved := cells.where("start < stop")).isEmpty():
        refined = (
            values.join(broadcast_if_small(unresolved, MAX_BROADCAST_CELLS), "series")
            .where("value BETWEEN start AND stop")
            .groupBy("series", "total", "below", _subcell_expr(PARTS_PER_SPLIT))
            .agg(*aggs)
        )
        cells = materialize(
            cells.where("start = stop").union(
                select_target_cells(refined, "series", "below")
            )
        )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.col("by_rank")[to_rank(position)] for to_rank in (F.floor, F.ceil)
        )
        fraction = position % 1
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return (
        cells.withColumn("rank", F.explode(ranks_in_cell))
        .groupBy("series", "total")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "start"))).alias(
                "by_rank"
            )
        )
        .select("series", F.array(*map(interpolate, positions)).alias("quantiles"))
    )


def _grid_cell_exprs() -> list[Column]:
    return [F.signum("value"), F.floor(F.log(F.abs("value")) * CELLS_PER_LOG_UNIT)]


def _build_initial_histograms(
    values: DataFrame, brackets: Mapping[int, Bracket] | None
) -> dict[Hashable, _Histogram]:
    """Build a log-scale histogram per series, with finer cells inside the series' bracket."""
    if not brackets:
        return _collect_histograms(values, "series", _grid_cell_exprs())
    encoded = json.dumps(
        [brackets.get(n) for n in range(max(brackets) + 1)], default=asdict
    )
    lookup = F.from_json(
        F.lit(encoded), "ARRAY<STRUCT<start: DOUBLE, stop: DOUBLE, size: BIGINT>>"
    )
    bounded = values.withColumn("bracket", F.get(lookup, "series")).select(
        "*", "bracket.*"
    )
    side = F.expr(
        "CASE WHEN value < start THEN -1 WHEN value <= stop THEN 0 ELSE 1 END"
    )
    subcell = _subcell_expr(
        max(2, min(PARTS_PER_SPLIT, PARTS_PER_SCAN // len(brackets)))
    )
    should_split = (side == 0) & F.expr("start < stop")
    return _collect_histograms(
        bounded, "series", [*_grid_cell_exprs(), side, F.when(should_split, subcell)]
    )


def _subcell_expr(num_subcells: int) -> Column:
    """Return a value's equal-width subcell index, or the value itself if its cell is small."""
    value = F.col("value")
    start = F.col("start")
    stop = F.col("stop")
    subcell_index = F.floor((value - start) / (stop - start) * num_subcells)
    return F.when(F.col("size") <= num_subcells, value).otherwise(subcell_index)


def _split(
    values: DataFrame, cells: Sequence[_HistogramCell]
) -> dict[_HistogramCell, _Histogram]:
    """Subdivide each cell and return a histogram of its values."""
    # At most two rows for each series and probability.
    bounds = create_local_dataframe(
        values.sparkSession,
        [(index, c.series, c.low, c.high, c.count) for index, c in enumerate(cells)],
        f"cell INT, series {values.schema['series'].dataType.simpleString()},"
        " start DOUBLE, stop DOUBLE, size BIGINT",
    )
    in_range = values.join(F.broadcast(bounds), "series").where(
        "value BETWEEN start AND stop"
    )
    subcell = _subcell_expr(max(2, min(PARTS_PER_SPLIT, PARTS_PER_SCAN // len(cells))))
    return {
        cells[index]: hist
        for index, hist in _collect_histograms(in_range, "cell", [subcell]).items()
    }


def _collect_histograms(
    values: DataFrame, by: str, cell: Sequence[Column]
) -> dict[Hashable, _Histogram]:
    cell_stats = values.groupBy(by, *cell).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    )
    stats_pdf = (
        cell_stats.select(by, "low", "high", "n")
        .toArrow()
        .to_pandas()
        .sort_values("low")
    )
    return {
        key: _Histogram(
            group.low.to_numpy(), group.high.to_numpy(), group.n.to_numpy().cumsum()
        )
        for key, group in stats_pdf.groupby(by)
    }
