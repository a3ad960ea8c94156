"""Tests for the country dimension's SCD Type 2 history. All countries and pages are synthetic."""

import json
from datetime import timedelta

import pytest

from panelgauge.errors import InvalidHistoryError
from panelgauge.jobs import history
from panelgauge.operators.versions import build_scd2_history, validate_scd2_history
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources.tables import COUNTRY_PAGES
from tests.awkward import START_TIME
from tests.support import assert_same_rows


def day(number):
    return None if number is None else START_TIME + timedelta(days=number)


def make_pages_df(spark, *page_specs):
    """Build pages from (page_id, day_offset, *records) tuples, each record being (code, name)."""
    rows = [
        (
            page_id,
            1,
            200,
            day(day_offset),
            json.dumps([{}, [{"id": code, "name": name} for code, name in records]]),
        )
        for page_id, day_offset, *records in page_specs
    ]
    return create_local_dataframe(spark, rows, COUNTRY_PAGES.ddl)


def make_version_rows(*rows):
    return [
        (*fields, None, None, *map(day, day_offsets)) for *fields, day_offsets in rows
    ]


def test_late_arriving_page_splits_version_and_replay_is_idempotent(spark, warehouse):
    initial_df = make_pages_df(
        spark, (5, 1, ("A", "Old"), ("B", None)), (6, 3, ("A", "Old"), ("A", "Ignored"))
    )
    assert history.merge_country_pages(initial_df, warehouse.root) == 2
    original_version = ("A", 1, "Old", (1, 3, None))
    unchanged_version = ("B", 1, None, (1, 1, None))
    assert_same_rows(
        warehouse.read(history.HISTORY),
        make_version_rows(original_version, unchanged_version),
    )

    late_df = make_pages_df(
        spark, (7, 2, ("A", None)), (8, 0, ("A", "Old")), (9, 3, ("A", "Ignored"))
    )
    assert history.merge_country_pages(late_df, warehouse.root) == 1
    split_versions = [
        ("A", 1, "Old", (0, 1, 2)),
        ("A", 2, None, (2, 2, 3)),
        ("A", 3, "Old", (3, 3, None)),
    ]
    assert_same_rows(
        warehouse.read(history.HISTORY),
        make_version_rows(*split_versions, unchanged_version),
    )

    assert history.merge_country_pages(initial_df.union(late_df), warehouse.root) == 0
    assert warehouse.current().number == 2


def test_builds_history_for_entity_spanning_many_partitions(spark, cluster_like):
    snapshots_df = spark.range(9000).selectExpr(
        "'A' AS code",
        "timestamp_seconds(id) AS seen",
        "nullif(id div 100 % 2, 0) AS size",
    )
    history_df = build_scd2_history(snapshots_df, "code", "seen", ["size"])
    epoch_exprs = [
        f"unix_seconds({name}) {name}"
        for name in ("valid_from", "last_seen", "valid_to")
    ]
    assert_same_rows(
        history_df.selectExpr("version_no", "size", *epoch_exprs),
        [
            (
                n + 1,
                n % 2 or None,
                100 * n,
                100 * n + 99,
                100 * n + 100 if n < 89 else None,
            )
            for n in range(90)
        ],
    )


@pytest.mark.parametrize(
    "spans",
    [
        *([first, (2, 2, None)] for first in [(1, 1, None), (1, 1, 3), (1, 2, 2)]),
        [(1, 1, 2)],
    ],
    ids=["two open", "overlapping", "seen after its end", "none open"],
)
def test_invalid_history_is_rejected(spark, spans):
    rows = make_version_rows(
        *[("A", n + 1, "Name", day_offsets) for n, day_offsets in enumerate(spans)]
    )
    with pytest.raises(InvalidHistoryError, match="'A'"):
        validate_scd2_history(
            create_local_dataframe(spark, rows, history.HISTORY.ddl), "code"
        )
