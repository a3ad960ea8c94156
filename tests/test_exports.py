"""Tests that exports are eventually consistent with their tables after simulated job crashes."""

import json
from pathlib import Path

import pytest

from panelgauge.jobs import exports
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources import files
from panelgauge.sources.outputs import COMPLETION_MARKER
from panelgauge.sources.tables import MOVERS, MOVERS_CSV, PANEL_CSV, SCORES_CSV
from tests.support import collect_tuples


def publish_mover(warehouse, country_code: str, fail: bool = False) -> None:
    mover_df = create_local_dataframe(
        warehouse.spark, [(1, country_code, "", 1.0, 2.0, 1.0)], MOVERS.ddl
    )
    with exports.publishing(warehouse) as draft:
        draft.replace({MOVERS: mover_df})
        exports.register_exports(draft, [MOVERS_CSV])
        if fail:
            crash()


def crash(*_):
    raise OSError("a crash made up for the test")


def get_export_dir(warehouse, export) -> Path:
    return Path(warehouse.outputs.path(export).removeprefix("file:"))


def assert_exports_match_tables(warehouse) -> None:
    release = warehouse.current()
    assert set(exports.states(release).values()) == {"current"}
    for _, table_count, export_count, mismatch_count in collect_tuples(
        exports.reconcile_exports(release)
    ):
        assert table_count == export_count > 0 == mismatch_count


def test_crash_before_release_leaves_export_unchanged(warehouse):
    publish_mover(warehouse, "OLD")
    with pytest.raises(OSError):
        publish_mover(warehouse, "NEW", fail=True)
    assert collect_tuples(warehouse.outputs.read(MOVERS_CSV), "country_code") == [
        ("OLD",)
    ]
    assert_exports_match_tables(warehouse)


@pytest.mark.parametrize(
    "step, state",
    [("write_exports", "stale"), ("extent", "incomplete")],
    ids=["before", "within"],
)
def test_crash_after_release_is_detected_and_repaired(warehouse, step, state):
    publish_mover(warehouse, "OLD")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(exports, "states", lambda _: {MOVERS_CSV: "stale"})
        patch.setattr(exports if state == "stale" else files, step, crash)
        publish_mover(warehouse, "NEW")
    release = warehouse.current()
    assert exports.states(release) == {MOVERS_CSV: state}
    expected = [("movers_csv", 1, 1, 2)] if state == "stale" else []
    assert collect_tuples(exports.reconcile_exports(release)) == expected

    assert exports.repair(release) == [MOVERS_CSV] and exports.repair(release) == []
    assert_exports_match_tables(warehouse)
    marker = json.loads(
        (get_export_dir(warehouse, MOVERS_CSV) / COMPLETION_MARKER).read_text()
    )
    assert marker["origin"]["release"] == release.number == 2


def test_truncated_export_is_detected_and_repaired(warehouse):
    publish_mover(warehouse, "OLD")
    next(get_export_dir(warehouse, MOVERS_CSV).glob("part-*")).write_text(
        "country_code\n"
    )
    assert exports.repair(warehouse.current()) == [MOVERS_CSV]
    assert_exports_match_tables(warehouse)
