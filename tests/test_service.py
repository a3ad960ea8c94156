"""Tests for the paginated data source and the download job, run against a fake service."""

import io
import json
import sys
import tracemalloc
import urllib.error
import urllib.request
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.types import StructType

from panelgauge import YearRange
from panelgauge.jobs.download import (
    FAILED_CALLS,
    download,
    fetch_observations,
    resume_download,
)
from panelgauge.plans import deliveries
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources import service, tables
from panelgauge.sources.catalog import Catalog, Indicator
from panelgauge.sources.service import PagedService
from panelgauge.sources.transport import PageResponse, PageRequest, HttpTransport
from tests import awkward
from tests.support import assert_declared_columns, assert_same_rows, collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_DELAY_OPTIONS = {"pause": 0, "calls_per_second": None}


@dataclass
class FakeClock:
    """Clock that advances only on sleep. Each task gets a copy, so all share one start time."""

    slept: list = field(default_factory=list)

    def now(self) -> float:
        return 1000.25 + sum(self.slept)

    def sleep(self, seconds: float) -> None:
        self.slept.append(seconds)


@dataclass
class FlakyTimingService:
    """Variable-latency service that fails every third page once and returns attempt timestamps."""

    clock: FakeClock
    times: list = field(default_factory=list)

    def __call__(
        self, request: PageRequest, years: YearRange, timeout: float
    ) -> PageResponse:
        self.times.append(self.clock.now())
        self.clock.sleep(request.page_no % 4 / 50)
        if request.page_no % 3 == 0 and len(self.times) == 1:
            return PageResponse(429)
        body, self.times = json.dumps(self.times), []
        return PageResponse(200, body)


@dataclass(frozen=True)
class FakeService:
    """Serves `lengths[indicator]` single-record pages, with response overrides from `broken`."""

    lengths: dict
    broken: dict = field(default_factory=dict)

    def __call__(
        self, request: PageRequest, years: YearRange, timeout: float
    ) -> PageResponse:
        if (request.indicator_code, request.page_no) in self.broken:
            return self.broken[request.indicator_code, request.page_no]
        code = f"C{request.page_no}"
        record = {
            "id": code,
            "countryiso3code": code,
            "date": years.last,
            "value": timeout,
        }
        page_count = self.lengths[request.indicator_code]
        return PageResponse(
            200,
            json.dumps([{"pages": page_count}, [record] if page_count != 0 else None]),
        )


def test_returns_observations_only_for_complete_requests(spark, warehouse):
    page_counts = {
        "long": 40,
        "unsaid": None,
        "none": 0,
        "cut": 3,
        "refused": 3,
        "down": 3,
    }
    page_counts["endless"] = 3_000_000_000
    overrides = {
        ("cut", 3): PageResponse(200, "[{}, ["),
        ("refused", 2): PageResponse(403, "[{}, []]"),
        ("down", 1): PageResponse(),
    }
    years = YearRange(1990, 1995)
    client = PagedService(
        FakeService(page_counts, overrides), years, timeout=7.0, **NO_DELAY_OPTIONS
    )
    requests_df = create_local_dataframe(
        spark, enumerate(page_counts), "request_id BIGINT, indicator_code STRING"
    )
    observations_df = fetch_observations(requests_df, client, warehouse)

    assert_same_rows(
        observations_df.select("indicator_code", "page_no", "year", "value"),
        [
            ("unsaid", 1, 1995, 7.0),
            *(("long", page, 1995, 7.0) for page in range(1, 41)),
        ],
    )
    assert_same_rows(
        warehouse.read(FAILED_CALLS).drop("request_id"),
        [
            ("cut", 3, 200, "malformed"),
            ("refused", 2, 403, "failed"),
            ("down", 1, None, "failed"),
            ("endless", 1, 200, "too_many_pages"),
        ],
    )
    assert service.read_figures(requests_df.limit(0), client).figures.isEmpty()


@pytest.mark.parametrize(
    "statuses, pauses",
    [
        ([200], [1]),
        ([None, 429, 200], [1, 2, 4]),
        ([503, 503, 500], [1, 2, 4]),
        ([404], [1]),
    ],
)
def test_retries_only_transient_failures_with_exponential_backoff(statuses, pauses):
    responses = map(PageResponse, statuses)
    clock = FakeClock()
    client = PagedService(
        lambda *_: next(responses), pause=1, calls_per_second=None, clock=clock
    )
    response = client.call(PageRequest(1, "A", 1), client.share())
    assert (response.http_status, clock.slept) == (statuses[-1], pauses)


def make_requests_df(spark, count: int):
    return spark.range(count).selectExpr(
        "1L request_id", "'A' indicator_code", "int(id) page_no"
    )


@pytest.mark.parametrize("tasks", [1, 64])
def test_combined_throughput_approaches_rate_limit_without_exceeding_it(spark, tasks):
    clock = FakeClock()
    options = {"pause": 0, "max_tasks": tasks, "calls_per_second": 10, "clock": clock}
    responses_df = service.fetch_pages(
        make_requests_df(spark, 960), PagedService(FlakyTimingService(clock), **options)
    )
    timestamps = np.sort(
        [
            ts
            for (body,) in collect_tuples(responses_df, "body")
            for ts in json.loads(body)
        ]
    )
    assert len(timestamps) == 1280
    assert (
        np.diff(timestamps).min() > 0.1 - 1e-6
        and len(timestamps) / np.ptp(timestamps) > 8
    )


def test_rate_limiter_does_not_burst_after_late_start_or_slow_request():
    clock = FakeClock([500.0])
    rate_limiter = PagedService(PageResponse, calls_per_second=2, clock=clock).share(
        1, 4
    )
    timestamps = []
    for delay in (0, 60, 0):
        rate_limiter.wait_for_turn()
        timestamps.append(clock.now())
        clock.sleep(delay + 0.1)
    assert timestamps == pytest.approx([1500.5, 1502.5, 1564.5])
    with pytest.raises(ValueError):
        PagedService(PageResponse, calls_per_second=0)


def test_fetches_all_pages_when_request_files_outnumber_tasks(spark, monkeypatch):
    monkeypatch.setattr(service, "CALLS_PER_TASK", 4)
    client = PagedService(FakeService({"A": 1}), max_tasks=2, **NO_DELAY_OPTIONS)
    responses_df = service.fetch_pages(make_requests_df(spark, 20), client)
    assert sorted(collect_tuples(responses_df, "page_no")) == list(zip(range(20)))


@pytest.mark.parametrize(
    "budget, shares", [(10, [750] * 5 + [751]), (1000, [1500, 1500, 1501])]
)
def test_partitions_are_balanced_and_grow_with_rate_limit(spark, budget, shares):
    client = PagedService(
        FakeService({"A": 1}), max_tasks=3, calls_per_second=budget, clock=FakeClock()
    )
    responses_df = service.fetch_pages(make_requests_df(spark, 4501), client)
    task_pages = collect_tuples(
        responses_df.selectExpr("spark_partition_id() AS task", "page_no")
    )
    assert sorted(Counter(task for task, _ in task_pages).values()) == shares
    assert [page_no for _, page_no in sorted(task_pages)] == list(range(4501))


def test_download_summary_does_not_reparse_pages(spark, tmp_path, capsys):
    catalog = Catalog(
        (Indicator("A", "a", 1, "A", True), Indicator("B", "b", 2, "B", False))
    )
    overrides = {
        ("A", 2): PageResponse(200, "[{}, ["),
        ("A", 3): PageResponse(200, "[{}, []]"),
    }
    client = PagedService(
        FakeService({None: 1, "A": 4, "B": 3_000_000_000}, overrides),
        **NO_DELAY_OPTIONS,
    )
    summary_df = download(spark, catalog, client, str(tmp_path))
    assert_same_rows(
        summary_df,
        [
            ("countries", None, "ok", 1, 1),
            ("indicators", "A", "ok", 2, 2),
            ("indicators", "A", "malformed", 1, None),
            ("indicators", "A", "empty", 1, 0),
            ("indicators", "B", "too_many_pages", 1, None),
        ],
    )
    summary_df.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "json" not in plan.lower()


@pytest.mark.parametrize("count, length", [(900, 13_000), (20, 600_000)])
def test_reader_memory_is_bounded_for_responses_with_multibyte_characters(
    spark, tmp_path, count, length
):
    def make_body(page_no: int) -> str:
        return f"😀{page_no}".ljust(length)

    requests_path = (tmp_path / "calls").as_uri()
    make_requests_df(spark, count).coalesce(1).write.parquet(requests_path)
    client = PagedService(
        lambda request, *_: PageResponse(200, make_body(request.page_no)),
        **NO_DELAY_OPTIONS,
    )
    schema = StructType.fromDDL(service.RESPONSE_SCHEMA)
    reader = service._CallReader(client, {"path": requests_path}, schema)
    (partition,) = reader.partitions()
    actual = [
        text for batch in reader.read(partition) for text in batch["body"].to_pylist()
    ]
    assert actual == [make_body(page_no) for page_no in range(count)]

    tracemalloc.start()
    try:
        max_batch_bytes = max(batch.nbytes for batch in reader.read(partition))
        peak_python_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_python_bytes + max_batch_bytes < count * length


def test_resume_download_fetches_only_missing_pages(spark, tmp_path):
    landing_dir = str(tmp_path)
    catalog = Catalog(
        (Indicator("A", "a", 1, "A", True), Indicator("B", "b", 2, "B", False))
    )
    page_counts = {None: 2, "A": 3, "B": 2}
    flaky_service = FakeService(
        page_counts, {("A", 2): PageResponse(503, "busy"), ("B", 1): PageResponse()}
    )
    assert_same_rows(
        download(
            spark,
            catalog,
            PagedService(flaky_service, max_tasks=2, **NO_DELAY_OPTIONS),
            landing_dir,
        ),
        [
            ("countries", None, "ok", 2, 2),
            ("indicators", "A", "ok", 2, 2),
            ("indicators", "A", "failed", 1, None),
            ("indicators", "B", "failed", 1, None),
        ],
    )
    assert_same_rows(
        deliveries.parse_entities(spark, landing_dir).select("code"), [("C1",), ("C2",)]
    )

    resumed = resume_download(
        spark, PagedService(FakeService(page_counts), **NO_DELAY_OPTIONS), landing_dir
    )
    assert resumed.lacking.isEmpty()
    columns = ["indicator_code", "page_no", "verdict", "attempts", "request_complete"]
    assert_same_rows(
        resumed.calls.select(*columns),
        [("A", 2, "ok", 2, True), ("B", 1, "ok", 2, True), ("B", 2, "ok", 1, True)],
    )
    observations_df = deliveries.parse_observations(spark, landing_dir).select(
        "indicator_code", "country_code"
    )
    assert_same_rows(
        observations_df,
        [("A", "C1"), ("A", "C2"), ("A", "C3"), ("B", "C1"), ("B", "C2")],
    )
    page_ids = collect_tuples(
        tables.read_input(spark, landing_dir, tables.INDICATOR_PAGES), "page_id"
    )
    assert sorted(page_ids) == list(zip(range(1, 8)))


def test_resume_download_starts_planned_request_and_fetches_missing_pages_once_per_run(
    spark, tmp_path
):
    awkward.write_table(tmp_path, tables.INDICATOR_PAGES, [])
    landing_dir = str(tmp_path / "landing")
    stored_df = tables.read_input(spark, str(tmp_path), tables.INDICATOR_PAGES)
    stored_df.write.parquet(tables.input_path(landing_dir, tables.INDICATOR_PAGES))
    planned_df = create_local_dataframe(
        spark, [(1, "A"), (2, None)], tables.DOWNLOAD_REQUESTS.ddl
    )
    overrides = {
        ("A", 2): PageResponse(200, '[{"pages": 3}, []]'),
        ("A", 3): PageResponse(500, "é"),
    }
    client = PagedService(FakeService({"A": 2}, overrides), **NO_DELAY_OPTIONS)

    calls_df = resume_download(spark, client, landing_dir, planned_df).calls
    assert_declared_columns("resume_download", calls_df)
    assert_same_rows(
        calls_df.select("page_no", "verdict", "records", "request_complete"),
        [(1, "ok", 1, False), (2, "empty", 0, False), (3, "failed", None, False)],
    )
    retry_calls_df = resume_download(spark, client, landing_dir, planned_df).calls
    assert collect_tuples(retry_calls_df) == [
        (1, 3, "A", 500, "failed", None, 2, 2, False)
    ]


def test_http_url_includes_page_and_year_range():
    transport = HttpTransport("https://service.invalid/v2/")
    years = YearRange(2013, 2022)
    assert transport.url(PageRequest(1, None, 2), years) == (
        "https://service.invalid/v2/country?format=json&per_page=300&page=2"
    )
    assert transport.url(PageRequest(1, "A/B", 3), years) == (
        "https://service.invalid/v2/country/all/indicator/A%2FB"
        "?format=json&per_page=20000&date=2013:2022&page=3"
    )


def test_http_transport_maps_successes_and_errors_to_page_responses(monkeypatch):
    class FakeOkResponse(io.BytesIO):
        status = 200

    outcomes = [
        FakeOkResponse("\ufeff[é]".encode()),
        urllib.error.HTTPError("", 503, "", None, io.BytesIO(b"busy")),
        TimeoutError(),
    ]

    def fake_urlopen(url, timeout):
        assert timeout == 5.0
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://service.invalid")
    actual = [transport(PageRequest(1, "A", 1), YearRange(1, 2), 5.0) for _ in range(3)]
    assert actual == [
        PageResponse(200, "[é]"),
        PageResponse(503, "busy"),
        PageResponse(),
    ]
