"""Tests for the name index and country bitmaps against brute-force filtering."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelgauge.operators.bitmaps import merge_entity_bitmaps, build_entity_bitmaps
from panelgauge.operators.substrings import NameIndex
from panelgauge.reporting import measures, slicers
from panelgauge.reporting.slicers import Selections, slice_cells, slice_rows
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources.tables import DASHBOARD_SELECTIONS, read_input
from tests.awkward import COUNTRY_NAMES
from tests.support import assert_same_rows, collect_tuples

SYLLABLES = (
    "ka vel Os tav ru ne Zer un da myr Ør quo lum bra ex ia fen dro Yar pav".split()
)


@pytest.fixture(scope="module")
def names():
    rng = random.Random(1)
    return sorted({"".join(rng.choices(SYLLABLES, k=5)) for _ in range(3000)})


def test_search_matches_brute_force_for_edge_case_names_and_query_lengths(spark):
    names = [*COUNTRY_NAMES, "İstanbul", "😀😀", "aaaaaaaaaaab", "x" * 150]
    queries = {
        name[start : start + n]
        for name in names[1:]
        for start in range(4)
        for n in range(13)
    }
    queries |= {query.upper() for query in queries} | {
        "%",
        "aaaaaaaab",
        "aaaaaaaaaaaa",
        "x" * 151,
    }
    index = NameIndex.build(
        create_local_dataframe(spark, zip(names), "label STRING"), "label"
    )
    matches_df = index.search(
        create_local_dataframe(spark, zip([*queries, None, "a"]), "typed STRING"),
        "typed",
    )
    pairs = [(query, name) for query in queries for name in set(names[1:]) if query]
    assert_same_rows(
        matches_df,
        [(query, name) for query, name in pairs if query.lower() in name.lower()],
    )


def test_bulk_search_returns_matching_rows_and_prunes_candidates(spark, names):
    rng = random.Random(2)
    substrings = ["ø", *(rng.choice(names)[n % 3 :][: 6 + n % 7] for n in range(9999))]
    queries = [
        query.upper() if n % 3 else query + "!" * (n % 2)
        for n, query in enumerate(substrings)
    ]
    selection_rows = [
        (n, [2] if n % 2 else None, None, None, None, query)
        for n, query in enumerate(queries)
    ]
    selections_df = create_local_dataframe(
        spark, selection_rows, DASHBOARD_SELECTIONS.ddl
    )
    scores_df = create_local_dataframe(
        spark, zip(names), "country_name STRING"
    ).selectExpr(
        "*", "explode(array(1, 2)) AS year", "'' AS region", "'' AS income_level"
    )
    selections = Selections.of(selections_df, scores_df)

    lowercase_names = [name.lower() for name in names]
    expected = [
        (n, name, year)
        for n, query in enumerate(map(str.lower, queries))
        for name, lowercase_name in zip(names, lowercase_names)
        if query in lowercase_name
        for year in ([2] if n % 2 else [1, 2])
    ]
    assert (
        sorted(
            collect_tuples(
                slice_rows(scores_df, selections).drop("region", "income_level")
            )
        )
        == expected
    )
    assert selections.index().where("_list != 0").isEmpty()
    candidates_df = NameIndex.build(scores_df, "country_name").candidates(
        selections_df, "name_search"
    )
    assert candidates_df.count() < 0.01 * len(names) * len(queries)


def test_bitmap_counts_are_exact_across_blocks_and_partitions(spark):
    # Entities appear in multiple regions, some entity IDs are null, and each partition spans several blocks.
    df = spark.range(300_000).selectExpr(
        "nullif(id * id % 200003, 7) AS entity",
        "id % 3 AS region",
        "id % 5 AS year",
        "1 AS rows",
    )
    bitmaps_df = build_entity_bitmaps(
        df.repartition(2, "entity"), "entity", ["region", "year"], ["rows"]
    )
    entities_by_region = (
        df.toArrow().to_pandas().query("year != 1").groupby("region").entity
    )
    expected = pd.concat(
        [entities_by_region.size(), entities_by_region.nunique()], axis=1
    ).itertuples()
    counts_df = merge_entity_bitmaps(
        bitmaps_df.where("year != 1"), ["region"], ["rows"]
    )
    assert_same_rows(counts_df, list(map(tuple, expected)))
    assert bitmaps_df.select("block").dropna().distinct().count() == 4


def test_selections_without_name_filter_avoid_row_fan_out(spark):
    scores_df = spark.range(40_000).selectExpr(
        "string(id div 4) AS country_code",
        "string(id div 8) AS country_name",
        "string(id div 4 % 2) AS region",
        "string(NULL) AS income_level",
        "int(id % 4) AS year",
        "1D AS score",
    )
    selection_rows = [
        (n, [n % 4, 3], [str(n % 2)], None, None, None) for n in range(500)
    ]
    selections = Selections.of(
        create_local_dataframe(spark, selection_rows, DASHBOARD_SELECTIONS.ddl),
        scores_df,
    )
    expected = [(n, 5000 * len({n % 4, 3}), 5000, 1.0) for n in range(500)]
    assert_same_rows(measures.cards(scores_df, selections), expected)

    assert slice_rows(scores_df, selections.by_name()).isEmpty()
    cells_df = build_entity_bitmaps(scores_df, "country_code", slicers.CELL_KEY, [])
    bitmap_bytes = (
        slice_cells(cells_df, selections).agg(F.sum(F.length("members"))).first()[0]
    )
    assert bitmap_bytes < sum(row_count for _, row_count, *_ in expected) / 4
