"""Streaming results match batch query results regardless of arrival order or failures."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from panelgauge.economy import FEATURES
from panelgauge.jobs.maintenance import bootstrap_table, bootstrap_deduplicated_facts
from panelgauge.jobs.models import save_model
from panelgauge.plans.scores import score_countries
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources import files, tables
from panelgauge.sources.feed import build_feed_cells
from panelgauge.sources.warehouse import Warehouse
from panelgauge.streaming import batches, cards, monitor, pages, panel
from tests import awkward
from tests.awkward import CODES_BY_FEATURE
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    defined,
    collect_tuples,
)

ROWS = awkward.make_tables()


class LandingZone:
    """A landing directory for input files, read by a streaming query that restarts on each drain."""

    def __init__(
        self, spark, base_dir: Path, table: tables.Table, job, *job_args
    ) -> None:
        self.spark = spark
        self.folder = base_dir / "landing"
        self.table = table
        self.job, self.arguments = job, job_args
        self.folder.mkdir()
        self.files = 0

    def deliver(self, rows: list[tuple]) -> None:
        self.files += 1
        awkward.write_rows(self.folder / f"{self.files}.parquet", self.table, rows)

    def drain(self) -> None:
        stream_df = batches.read_parquet_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )
        self.job(stream_df, *self.arguments).trigger(
            availableNow=True
        ).start().awaitTermination()

    def deliver_everything(self) -> None:
        """Process all test rows in four micro-batches (one empty), restarting after the first."""
        rows = ROWS[self.table]
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.drain()
        for batch_rows in (
            [],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :],
        ):
            self.deliver(batch_rows)
        self.drain()


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr(batches, "FOLDERS_BEFORE_COMPACTION", 2)


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_committed_exactly_once_after_crash(
    spark, tmp_path, warehouse, published
):
    years_table = tables.Table("years", "year INT")

    def job(stream_df):
        return batches.publish_batches(
            stream_df,
            warehouse,
            "copy",
            lambda draft, batch_df: draft.append({years_table: batch_df}),
        )

    def simulate_crash(*args, create_text=files.create_text):
        if published:
            create_text(*args)
        raise OSError("a crash made up for the test")

    landing = LandingZone(spark, tmp_path, years_table, job)
    landing.deliver([(1,), (2,)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", simulate_crash)
        landing.drain()
    landing.deliver([(3,)])
    landing.drain()
    assert_same_rows(warehouse.read(years_table), [(1,), (2,), (3,)])


def test_streaming_parse_matches_batch_parse(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "parsed")
    landing = LandingZone(
        spark, tmp_path, tables.INDICATOR_PAGES, pages.parse_pages, output_dir
    )
    landing.deliver_everything()
    assert_same_rows(
        pages.read_parsed_observations(spark, output_dir),
        defined(awkward_dir, "parse_observations"),
    )

    rejected_records = collect_tuples(
        defined(awkward_dir, "rejection_reasons"), "page_id", "record_no", "reason"
    )
    rejected_pages = [
        (page_id, None, verdict)
        for feed, page_id, verdict, record_count in collect_tuples(
            defined(awkward_dir, "response_audit")
        )
        if feed == "indicators" and record_count is None
    ]
    quarantined_df = pages.read_parse_quarantine(spark, output_dir).select(
        "page_id", "record_no", "reason"
    )
    assert_same_rows(quarantined_df, rejected_records + rejected_pages)


def test_dimension_keeps_earliest_record_despite_late_arrival(
    spark, awkward_dir, tmp_path, warehouse
):
    bootstrap_table(warehouse, awkward_dir, tables.DIM_COUNTRY)
    landing = LandingZone(
        spark, tmp_path, tables.COUNTRY_PAGES, pages.load_dimension, warehouse
    )
    landing.deliver_everything()
    landing.deliver(ROWS[tables.COUNTRY_PAGES])
    landing.drain()
    expected = defined(awkward_dir, "dimension_insert_ignore").drop_columns("inserted")
    assert_same_rows(warehouse.read(tables.DIM_COUNTRY), expected)


def get_quarantine_reason(row: tuple) -> str | None:
    _, _, country_code, _, year, value, _ = row
    if value is None or not isfinite(value):
        return "missing_value"
    return None if country_code and year in range(2013, 2023) else "bad_key"


def test_live_panel_matches_batch_panel(spark, awkward_dir, tmp_path, warehouse):
    def job(stream_df):
        return panel.upsert_panel(stream_df, warehouse, CODES_BY_FEATURE)

    LandingZone(spark, tmp_path, tables.OBSERVATIONS, job).deliver_everything()
    release = warehouse.current()
    assert_same_rows(panel.LIVE_PANEL.read(release), defined(awkward_dir, "wide_panel"))
    assert len(release.paths(panel.LIVE_PANEL.table)) <= 2
    assert_same_rows(
        release.read(tables.QUARANTINED_OBSERVATIONS).select("record_id", "reason"),
        [
            (row[0], get_quarantine_reason(row))
            for row in ROWS[tables.OBSERVATIONS]
            if get_quarantine_reason(row)
        ],
    )


def test_monitor_counts_deduplicated_records_by_utc_date(spark, tmp_path, warehouse):
    landing = LandingZone(
        spark, tmp_path, tables.OBSERVATIONS, monitor.monitor_feed, warehouse
    )
    landing.deliver_everything()

    daily_counts = defaultdict(Counter)
    for row in {row[0]: row for row in ROWS[tables.OBSERVATIONS]}.values():
        daily_counts[row[-1].date(), row[1]][get_quarantine_reason(row)] += 1
    expected = [
        (*key, counts.total(), counts[None], counts["missing_value"], counts["bad_key"])
        for key, counts in daily_counts.items()
    ]
    assert_same_rows(warehouse.read(monitor.DAILY_COUNTS), expected)


def make_observation(
    record_id: int, country_code: str, year: int, value: float | None, day: int = 0
) -> tuple:
    fetched_at = awkward.START_TIME + timedelta(days=day)
    return (
        record_id,
        awkward.INDICATORS[0],
        country_code,
        country_code,
        year,
        value,
        fetched_at,
    )


@pytest.fixture
def reads(monkeypatch):
    """Record the table name and paths of each warehouse read."""
    recorded_reads = []
    read_folders = files.read_folders

    def read_folders_spy(spark, table, paths):
        recorded_reads.extend([(table.name, paths)] if paths else [])
        return read_folders(spark, table, paths)

    monkeypatch.setattr(batches, "FOLDERS_BEFORE_COMPACTION", 100)
    monkeypatch.setattr(files, "read_folders", read_folders_spy)
    return recorded_reads


@pytest.mark.parametrize(
    "stored, first",
    [
        ([(1, "A", "A", 2021, 40.0, *[None] * 5)], make_observation(1, "A", 2022, 0.0)),
        ([], make_observation(9, "A", 2022, None)),
    ],
    ids=["one figure of a new year", "nothing to score yet"],
)
def test_rescoring_continues_after_sparse_first_batch(
    spark, tmp_path, warehouse, stored, first
):
    def job(stream_df):
        return panel.rescore_on_arrival(stream_df, warehouse, CODES_BY_FEATURE)

    awkward.write_table(tmp_path, tables.FACT_ECONOMIC, stored)
    bootstrap_deduplicated_facts(warehouse, str(tmp_path))
    landing = LandingZone(spark, tmp_path, tables.OBSERVATIONS, job)
    landing.deliver([first])
    landing.drain()
    values = {"A": 0.0, "B": 50.0, "C": 200.0}
    landing.deliver(
        [
            make_observation(n, code, 2022, values[code])
            for n, code in enumerate(values, start=1)
        ]
    )
    landing.drain()
    expected = [("A", 2022, 0.0), ("B", 2022, 25.0), ("C", 2022, 100.0)]
    scores_df = warehouse.read(tables.FACT_SCORES).select(
        "country_code", "year", "score"
    )
    assert_same_rows(scores_df, expected + [("A", 2021, 20.0)] * len(stored))


def test_skipped_batch_refreshes_catalog_tables(spark, tmp_path, warehouse):
    def update(draft, batch_df):
        draft.create([tables.DIM_YEAR])
        draft.replace({tables.DIM_YEAR: batch_df})

    def simulate_crash(*_):
        raise OSError("a crash made up for the test")

    job_and_args = batches.publish_batches, warehouse, "copy", update
    landing = LandingZone(spark, tmp_path, tables.DIM_YEAR, *job_and_args)
    landing.deliver([(1,)])
    landing.drain()
    landing.deliver([(2,)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_bind", simulate_crash)
        landing.drain()
    landing.drain()
    assert collect_tuples(spark.table(warehouse.sql_name(tables.DIM_YEAR))) == [(2,)]


def test_compaction_skips_large_old_directories(spark, warehouse):
    log_table = tables.Table("log", "n INT, part INT", partition_by=("part",))
    path_history = []
    with warehouse.publishing() as draft:
        for batch_id in range(7):
            batch_df = create_local_dataframe(
                spark, [(batch_id, 0), (batch_id, 1)], log_table.ddl
            )
            batches.append_and_compact(draft, log_table, batch_df)
            path_history.append(draft.pieces(log_table, [0]))
    assert list(map(len, path_history)) == [1, 1, 2, 1, 2, 2, 3]
    assert len({paths[0] for paths in path_history[3:]}) == 1
    assert_same_rows(
        warehouse.read(log_table),
        [(n, partition) for n in range(7) for partition in (0, 1)],
    )


def test_monitor_batch_reads_only_affected_date_partitions(spark, warehouse, reads):
    for days in (range(5), (0, 4)):
        rows = [make_observation(day, "A", 2022, 1.0, day) for day in days]
        with warehouse.publishing() as draft:
            monitor.count_batch(
                draft, create_local_dataframe(spark, rows, tables.OBSERVATIONS.ddl)
            )
    (paths,) = [paths for name, paths in reads if name == monitor.COUNTED_RECORDS.name]
    assert sorted(path.rpartition("=")[2] for path in paths) == [
        "2023-07-01",
        "2023-07-05",
    ]
    assert collect_tuples(warehouse.read(monitor.DAILY_COUNTS), "records") == [(1,)] * 5


def test_live_cards_read_only_affected_buckets_once(
    spark, awkward_dir, warehouse, reads
):
    bootstrap_table(warehouse, awkward_dir, tables.DIM_COUNTRY)
    save_model(warehouse, score_countries(spark, awkward_dir).model)
    for rows in (ROWS[tables.OBSERVATIONS], [make_observation(-1, "C20", 2022, 1.0)]):
        reads.clear()
        with warehouse.publishing() as draft:
            batch_df = create_local_dataframe(spark, rows, tables.OBSERVATIONS.ddl)
            cards.update_cards(draft, batch_df, CODES_BY_FEATURE)
    assert [len(paths) for name, paths in reads if name == cards.CARDS_PANEL.name] == [
        1
    ]


def test_rescoring_shuffles_batch_once_before_fact_merge(
    spark, tmp_path, warehouse, monkeypatch
):
    merge_inputs = []
    monkeypatch.setattr(batches, "FOLDERS_BEFORE_COMPACTION", 100)
    monkeypatch.setattr(panel, "merge_facts", lambda draft, df: merge_inputs.append(df))
    monkeypatch.setattr(panel, "write_results", lambda *_, **__: None)
    with warehouse.publishing() as draft:
        draft.create([tables.FACT_ECONOMIC])
    job_and_args = panel.rescore_on_arrival, warehouse, CODES_BY_FEATURE
    landing = LandingZone(spark, tmp_path, tables.OBSERVATIONS, *job_and_args)
    landing.deliver(
        [
            make_observation(-1, "C0", 2013, -1.0, day=1),
            make_observation(-2, "C0", 2014, -2.0, day=-1),
        ]
    )
    landing.drain()
    landing.deliver(
        [
            make_observation(n, f"C{n // 10}", 2013 + n % 10, n / 7)
            for n in range(20_000)
        ]
    )

    cells_df = build_feed_cells(
        spark.read.parquet(str(landing.folder)), CODES_BY_FEATURE
    )
    assert measure_shuffle_bytes(spark, landing.drain) < 1.3 * measure_shuffle_bytes(
        spark, cells_df.toArrow
    )
    expected = [
        (f"C{n // 10}", 2013 + n % 10, n / 7 if n else -1.0) for n in range(20_000)
    ]
    assert_same_rows(
        merge_inputs[-1].select("country_code", "year", FEATURES[0]), expected
    )
