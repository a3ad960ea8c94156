"""A Spark data source for the paginated JSON service.

A request's page count is only known from its first page, so pages are fetched in two phases: all
first pages, then the rest. Each phase's calls are written as a table, with one task per file. This
distributes the work whether there are many requests or a single very large one.
"""

from __future__ import annotations

import math
import re
import urllib.parse
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from panelgauge.economy import YEARS
from panelgauge.operators.keys import add_row_numbers
from panelgauge.runtime import (
    create_local_dataframe,
    materialize,
    remove_at_exit,
    make_scratch_path,
)
from panelgauge.sources import files, responses
from panelgauge.sources.pacing import Clock, TaskRateLimit
from panelgauge.sources.transport import PageResponse, PageRequest, Transport
from panelgauge.spec import YearRange

FORMAT = "paged_json"
CALL_COLUMNS = ["request_id", "indicator_code", "page_no"]
RESPONSE_SCHEMA = (
    "request_id BIGINT, indicator_code STRING, page_no INT, http_status INT,"
    " fetched_at TIMESTAMP, body STRING"
)
CALLS_PER_TASK = 1000

# Rate limit capacity goes unused between reads. If the limit allows more calls in this interval
# than a read's tasks would make, each task is assigned more calls.
READ_SECONDS = 30

# Flush buffered responses to Spark at this size, since a single page can be several megabytes.
BATCH_BYTES = 1 << 20

# Timeouts, throttling and server errors are retryable; other statuses are not.
TRANSIENT_STATUSES = frozenset({None, 408, 429, *range(500, 600)})


@dataclass(frozen=True)
class PagedService:
    """Client for a paginated service, with rate limit, retry and concurrency settings.

    `calls_per_second` limits calls across all tasks, including retries, regardless of cluster size;
    None disables the limit. Each task also waits `pause` seconds after a call, doubling the delay
    on every retry. `max_tasks` limits concurrency and defaults to one task per core.
    """

    transport: Transport
    years: YearRange = YEARS
    timeout: float = 60.0
    pause: float = 0.3
    attempts: int = 3
    max_tasks: int | None = None
    calls_per_second: float | None = 3.0
    clock: Clock = Clock()

    def __post_init__(self) -> None:
        if self.calls_per_second is not None and self.calls_per_second <= 0:
            raise ValueError("calls_per_second must be positive")

    def register(self, spark: SparkSession) -> None:
        """Enable `spark.read.format("paged_json").load(folder)` for a Parquet folder of calls.

        The options `first_file` and `files` restrict a read to a range of the folder's files.
        """
        service = self

        class PagedJsonSource(DataSource):
            @classmethod
            def name(cls) -> str:
                return FORMAT

            def schema(self) -> str:
                return RESPONSE_SCHEMA

            def reader(self, schema) -> DataSourceReader:
                return _CallReader(service, self.options, schema)

        spark.dataSource.register(PagedJsonSource)

    def share(self, task_index: int = 0, num_tasks: int = 1) -> TaskRateLimit:
        """Return a rate limiter for one task's share of the global limit."""
        return TaskRateLimit(self.clock, self.calls_per_second, task_index, num_tasks)

    def call(
        self, page_request: PageRequest, rate_limiter: TaskRateLimit
    ) -> PageResponse:
        """Fetch one page, retrying transient failures with exponential backoff."""
        for attempt in range(self.attempts):
            rate_limiter.wait_for_turn()
            response = self.transport(page_request, self.years, self.timeout)
            self.clock.sleep(self.pause * 2**attempt)
            if response.http_status not in TRANSIENT_STATUSES:
                break
        return response


class _CallReader(DataSourceReader):
    """Executes one file of calls per task. All tasks in a read share the rate limit."""

    def __init__(self, service: PagedService, options, schema) -> None:
        self.service = service
        self.folder = options["path"]
        self.schema = to_arrow_schema(schema)
        first_file = int(options.get("first_file", 0))
        count = options.get("files")
        self.chosen = slice(first_file, first_file + int(count) if count else None)

    def _file_system(self) -> tuple[pyarrow.fs.FileSystem, str]:
        uri = urllib.parse.quote(re.sub(r"^s3[an]:", "s3:", self.folder), safe=":/@")
        return pyarrow.fs.FileSystem.from_uri(uri)

    def partitions(self) -> list[InputPartition]:
        fs, folder = self._file_system()
        entries = fs.get_file_info(pyarrow.fs.FileSelector(folder))
        paths = sorted(entry.path for entry in entries if entry.extension == "parquet")[
            self.chosen
        ]
        return [
            InputPartition((path, task_index, len(paths)))
            for task_index, path in enumerate(paths)
        ]

    def read(self, partition: InputPartition) -> Iterator[pyarrow.RecordBatch]:
        path, task_index, num_tasks = partition.value
        rate_limiter = self.service.share(task_index, num_tasks)
        buffer = []
        buffered_bytes = 0
        for page_request in self._calls(path):
            response = self.service.call(page_request, rate_limiter)
            # Buffer as bytes: a single emoji makes a Python string use four bytes per character.
            body = None if response.body is None else response.body.encode()
            buffer.append(
                {
                    "request_id": page_request.request_id,
                    "indicator_code": response.indicator_code
                    or page_request.indicator_code,
                    "page_no": page_request.page_no,
                    "http_status": response.http_status,
                    "fetched_at": datetime.now(UTC),
                    "body": body,
                }
            )
            buffered_bytes += len(body or b"")
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= CALLS_PER_TASK:
                yield pyarrow.RecordBatch.from_pylist(buffer, self.schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pyarrow.RecordBatch.from_pylist(buffer, self.schema)

    def _calls(self, path: str) -> Iterator[PageRequest]:
        with self._file_system()[0].open_input_file(path) as source:
            for batch in pyarrow.parquet.ParquetFile(source).iter_batches(
                columns=CALL_COLUMNS
            ):
                yield from (PageRequest(**fields) for fields in batch.to_pylist())


def fetch_pages(
    calls: DataFrame, service: PagedService, *, judge: bool = False
) -> DataFrame:
    """Execute each call and return the response from its final attempt.

    Responses are materialized so that neither downstream actions nor executor loss can call the
    service again and get different results. Large workloads are split into several reads, each
    with as many tasks as can run concurrently, to make full use of the rate limit.

    With `judge`, each response is stored with its `verdict` and its number of `records`. Pages are
    then parsed while their task waits on the rate limiter, instead of in a separate pass.
    """
    spark = calls.sparkSession
    postprocess = _with_verdict if judge else lambda answers: answers
    count = calls.count()
    if not count:
        return postprocess(create_local_dataframe(spark, [], RESPONSE_SCHEMA))
    parallelism = service.max_tasks or spark.sparkContext.defaultParallelism
    folder = files.qualify_path(spark, make_scratch_path(spark, "calls"))
    calls_per_read = max(
        parallelism * CALLS_PER_TASK, (service.calls_per_second or 0) * READ_SECONDS
    )
    _partition_calls_evenly(
        calls, count, parallelism * math.ceil(count / calls_per_read)
    ).write.parquet(folder)
    remove_at_exit(spark, folder)
    file_count = sum(
        name.endswith(".parquet") for name in files.list_child_names(spark, folder)
    )
    service.register(spark)
    reads = [
        materialize(
            postprocess(
                spark.read.load(
                    folder, FORMAT, first_file=first_file, files=parallelism
                )
            )
        )
        for first_file in range(0, file_count, parallelism)
    ]
    return reduce(DataFrame.union, reads)


def _partition_calls_evenly(calls: DataFrame, count: int, num_tasks: int) -> DataFrame:
    """Split sorted calls into one contiguous partition per task. Sizes differ by at most one.

    A task that finishes early can't release its share of the rate limit, so the largest partition
    determines the duration of a read.
    """
    numbered_calls = add_row_numbers(
        calls.select(*CALL_COLUMNS), ["request_id", "page_no"], "call_no", 0
    )
    partition_id = F.expr(f"call_no * {num_tasks} DIV {count}").cast("int")
    return (
        numbered_calls.repartitionById(num_tasks, partition_id)
        .sortWithinPartitions("call_no")
        .drop("call_no")
    )


def _with_verdict(answers: DataFrame) -> DataFrame:
    record_count = responses.record_count_expr().alias("records")
    return classify_responses(answers).select(*answers.columns, "verdict", record_count)


def fetch_requests(
    requests: DataFrame, service: PagedService, *, judge: bool = False
) -> DataFrame:
    """Fetch all pages of each request. Expects one (`request_id`, `indicator_code`) row each."""
    first_pages = fetch_pages(
        requests.withColumn("page_no", F.lit(1)), service, judge=judge
    )
    classified_pages = responses.classify_pages(first_pages.drop("verdict")).where(
        ~responses.has_too_many_pages()
    )
    page_counts = classified_pages.select(
        "request_id", "indicator_code", "pages_announced"
    )
    remaining_calls = responses.explode_page_numbers(
        materialize(page_counts), 2, "pages_announced"
    )
    return first_pages.unionByName(fetch_pages(remaining_calls, service, judge=judge))


def classify_responses(answers: DataFrame) -> DataFrame:
    """Apply `classify_pages`, with the verdict `too_many_pages` where pagination was skipped."""
    exceeds_page_limit = (F.col("page_no") == 1) & responses.has_too_many_pages()
    verdict = F.when(exceeds_page_limit, "too_many_pages").otherwise(F.col("verdict"))
    records_json = F.when(~exceeds_page_limit, F.col("listing"))
    return responses.classify_pages(answers).withColumns(
        {"verdict": verdict, "listing": records_json}
    )


@dataclass(frozen=True)
class ServiceReadResult:
    """Valid observations from complete requests, and the failed calls of incomplete ones."""

    figures: DataFrame
    failed_calls: DataFrame


def read_figures(requests: DataFrame, service: PagedService) -> ServiceReadResult:
    """Fetch indicator observations, excluding incomplete requests, which would look like gaps."""
    classified_pages = classify_responses(fetch_requests(requests, service))
    parsed_records = materialize(
        responses.parse_observation_records(
            classified_pages, service.years, keep_text=False
        )
    )
    failed_calls = parsed_records.where(F.isnull("record_no")).select(
        *CALL_COLUMNS, "http_status", "reason"
    )
    incomplete_requests = failed_calls.select("request_id").distinct()
    observations = responses.accepted(parsed_records).join(
        incomplete_requests, "request_id", "left_anti"
    )
    return ServiceReadResult(observations, failed_calls)
