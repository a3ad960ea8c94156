"""Validate landed JSON response pages and flatten their records into typed rows.

A valid body is `[header, [record, ...]]`. Bad input never raises and is never dropped silently:
`parse_*_records` returns a row for every bad page and every record, with a `reason` if it is
rejected, so that one parse feeds both the load and the quarantine. Callers that don't need the
`raw` text of rejected input can save a third of the work with `keep_text=False`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.economy import YEARS
from panelgauge.functions.text import has_text, parse_count, parse_number, parse_year
from panelgauge.operators.keys import keep_first_per_key
from panelgauge.spec import YearRange

COUNTRY_RECORD_SCHEMA = (
    "id STRING, name STRING, region STRUCT<id: STRING, value: STRING>,"
    " incomeLevel STRUCT<value: STRING>"
)
# The service sends dates and values both quoted and unquoted, so they are read as strings first.
OBSERVATION_RECORD_SCHEMA = (
    "countryiso3code STRING, country STRUCT<value: STRING>, date STRING, value STRING"
)

# Identifiers of country list entries that are aggregates of other countries.
AGGREGATE_REGION_ID = "NA"
WORLD_CODE = "WLD"

# Deduplication order: keep the record that landed first for each country.
LISTING_ORDER = ["page_id", "record_no"]

HTTP_OK = 200
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PAGES_PER_BLOCK = 1000
MAX_PAGE_NO = 2**31 - 1

# Captures the JSON text up to the next number outside a string, and that number.
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
# Only numbers with many digits or an exponent can change in a round trip through a double.
LOSSY_NUMBER_PATTERN = r"[0-9](?:[0-9.]{16}|[eE])"


def is_usable() -> Column:
    """Check whether a page from `classify_pages` is usable and needs no refetch."""
    return F.col("verdict").isin("ok", "empty")


def has_too_many_pages() -> Column:
    """Check whether the reported page count overflows `page_no`, so the request can't complete."""
    return F.coalesce(F.col("pages_announced") > MAX_PAGE_NO, F.lit(False))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Classify each page as `failed`, `malformed`, `empty` or `ok`.

    Adds the result as `verdict` and, for usable pages, `listing` (the record array as JSON text)
    and `pages_announced` (the header's page count).
    """
    body = F.col("body")
    parts = F.col("_parts")
    records_json = F.get("_parts", 1)
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    verdict = (
        F.when(~is_http_ok, "failed")
        .when(parts.isNull(), "malformed")
        .when(records_json.isNull(), "empty")
        .when(
            ~records_json.startswith("[") | _is_listing_quoted(body, parts), "malformed"
        )
        .when(records_json == "[]", "empty")
        .otherwise("ok")
    )
    page_count = parse_count(F.get_json_object(F.get(parts, 0), "$.pages"))
    return (
        pages.withColumn("_mark", _sentinel_expr(body))
        .transform(
            _with_pushdown_barrier,
            _framed=F.when(is_http_ok, _parse_with_sentinel(body, F.col("_mark"))),
        )
        .withColumn("_parts", _strip_sentinel(F.col("_framed"), F.col("_mark")))
        .transform(_with_pushdown_barrier, verdict=verdict)
        .select(
            *pages.columns,
            "verdict",
            F.when(is_usable(), F.coalesce(records_json, F.lit("[]"))).alias("listing"),
            F.when(is_usable(), page_count).alias("pages_announced"),
        )
    )


def record_count_expr() -> Column:
    """Return the record count of a page from `classify_pages`, or null if it isn't usable."""
    return F.json_array_length("listing")


def _with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator to block Catalyst's predicate pushdown.

    With a plain projection, a filter on a parsed field would parse the text a second time.
    """
    fields = [value.alias(name) for name, value in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def _parse_with_sentinel(body: Column, sentinel: Column) -> Column:
    """Parse `[body, ["end", hash]]` to detect trailing content, which Spark otherwise ignores."""
    wrapped = F.concat(F.lit("["), body, F.lit(',["end","'), sentinel, F.lit('"]]'))
    return F.from_json(wrapped, "ARRAY<ARRAY<STRING>>", STRICT_JSON_OPTIONS)


def _strip_sentinel(wrapped: Column, sentinel: Column) -> Column:
    is_well_formed = (F.size(wrapped) == 2) & (
        F.get(wrapped, 1) == F.array(F.lit("end"), sentinel)
    )
    return F.when(is_well_formed, F.get(wrapped, 0))


def _sentinel_expr(body: Column) -> Column:
    """Return a sentinel that can't occur in the body unless the body contains its own hash."""
    return F.hex(F.xxhash64(body))


def _is_listing_quoted(body: Column, parts: Column) -> Column:
    """Check whether element 1 is a JSON string that only looks like an array.

    The common case, a two-element body ending in two brackets, skips the variant parse.
    """
    # Slice as bytes, because counting characters would scan the whole body.
    suffix = F.substring(body.cast("binary"), -32, 32).cast("string")
    is_known_array = (F.size(parts) == 2) & suffix.rlike(r"\]\s*\]\s*\z")
    element_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(body), "$[1]", "variant")
    )
    return ~is_known_array & element_type.eqNullSafe("STRING")


def _explode_records(
    classified_pages: DataFrame, feed: str, schema: str, keep_text: bool
) -> DataFrame:
    """Return one row per parsed `record`, plus one with a null `record_no` per bad page.

    Each array is parsed in a single pass. Records are parsed individually only if the array
    contains a non-object element, which makes the whole array parse as null.
    """
    parsed = _with_pushdown_barrier(
        classified_pages, _objects=F.from_json("listing", f"ARRAY<STRUCT<{schema}>>")
    )
    record_texts = _extract_record_json(F.col("listing"))
    fallback_records = F.transform(record_texts, lambda text: F.from_json(text, schema))
    records = F.coalesce("_objects", fallback_records, F.array(F.lit(None)))
    raw = F.array().cast("array<string>")
    if keep_text:
        may_lose_precision = is_usable() & F.col("body").rlike(LOSSY_NUMBER_PATTERN)
        raw = F.coalesce(
            F.when(may_lose_precision, _extract_verbatim_record_json()),
            record_texts,
            F.array("body"),
        )
    pairs = F.posexplode(F.arrays_zip(records.alias("record"), raw.alias("raw")))
    passthrough_columns = [
        name
        for name in classified_pages.columns
        if name not in ("body", "listing", "pages_announced")
    ]
    record_no = F.when(is_usable(), F.col("_place") + 1)
    return parsed.select(*passthrough_columns, pairs.alias("_place", "_pair")).select(
        *passthrough_columns,
        F.lit(feed).alias("feed"),
        record_no.alias("record_no"),
        "_pair.*",
    )


def _extract_record_json(records_json: Column) -> Column:
    """Return each record's JSON text, restoring the quotes that Spark strips from strings."""

    def restore_quotes(text: Column, value: Column) -> Column:
        return F.when(
            F.schema_of_variant(value) == "STRING", F.to_json(value)
        ).otherwise(text)

    record_texts = F.from_json(records_json, "ARRAY<STRING>")
    values = F.coalesce(
        F.try_parse_json(records_json).cast("array<variant>"), F.array()
    )
    return F.when(F.isnotnull("_objects"), record_texts).otherwise(
        F.zip_with(record_texts, values, restore_quotes)
    )


def _extract_verbatim_record_json() -> Column:
    """Return each record's JSON text, preserving numbers by parsing them as tagged strings."""

    def extract_with_sentinel(sentinel: Column) -> Column:
        tagged_body = F.regexp_replace(
            "body", NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), sentinel, F.lit('$2"'))
        )
        record_texts = _extract_record_json(
            F.get(F.from_json(tagged_body, "ARRAY<STRING>"), 1)
        )
        number_pattern = F.concat(F.lit('"'), sentinel, F.lit('([^"]*)"'))
        return F.transform(
            record_texts, lambda text: F.regexp_replace(text, number_pattern, "$1")
        )

    return F.transform(F.array(_sentinel_expr(F.col("body"))), extract_with_sentinel)[0]


def parse_country_records(
    classified_pages: DataFrame, *, keep_text: bool = True
) -> DataFrame:
    """Flatten classified country list pages to `code`, `name`, `region` and `income_level`."""
    code = F.col("record.id")
    is_aggregate = (code == WORLD_CODE) | (
        F.col("record.region.id") == AGGREGATE_REGION_ID
    )
    reason = F.when(~has_text(code), "no_code").when(is_aggregate, "aggregate")
    fields = {
        "code": code,
        "name": F.col("record.name"),
        "region": F.col("record.region.value"),
        "income_level": F.col("record.incomeLevel.value"),
    }
    records = _explode_records(
        classified_pages, "countries", COUNTRY_RECORD_SCHEMA, keep_text
    )
    return _with_rejection_reason(records.withColumns(fields), reason, keep_text)


def parse_observation_records(
    classified_pages: DataFrame, years: YearRange = YEARS, *, keep_text: bool = True
) -> DataFrame:
    """Flatten opened indicator pages to `country_code`, `country_name`, `year` and `value`."""
    reason = (
        F.when(F.isnull("record.value"), "no_value")
        .when(~has_text(F.col("country_code")), "no_code")
        .when(F.isnull("year"), "bad_year")
        .when(F.isnull("value"), "bad_value")
        .when(~years.covers(F.col("year")), "out_of_range")
    )
    typed_records = _with_pushdown_barrier(
        _explode_records(
            classified_pages, "indicators", OBSERVATION_RECORD_SCHEMA, keep_text
        ),
        country_code=F.col("record.countryiso3code"),
        country_name=F.col("record.country.value"),
        year=parse_year(F.col("record.date")),
        value=parse_number(F.col("record.value")),
    )
    return _with_rejection_reason(typed_records, reason, keep_text)


def _with_rejection_reason(
    records: DataFrame, record_reason: Column, keep_text: bool
) -> DataFrame:
    """Add the rejection `reason`, and keep the `raw` text only for rejected rows."""
    reason = F.when(is_usable(), record_reason).otherwise(F.col("verdict"))
    raw = F.coalesce("raw", F.when(is_usable(), "null"))
    return (
        records.withColumn("reason", reason)
        .withColumn("raw", F.when(F.isnotnull("reason") & F.lit(keep_text), raw))
        .drop("record", "verdict")
    )


def accepted(parsed_records: DataFrame) -> DataFrame:
    return parsed_records.filter(F.isnull("reason")).drop(
        "feed", "http_status", "raw", "reason"
    )


def get_rejected_pages(parsed_records: DataFrame) -> DataFrame:
    return parsed_records.filter(F.isnull("record_no")).select(
        "feed", "page_id", "http_status", "reason", F.col("raw").alias("body")
    )


def get_rejected_records(parsed_records: DataFrame) -> DataFrame:
    rejected = parsed_records.filter(F.isnotnull("record_no") & F.isnotnull("reason"))
    return rejected.withColumnsRenamed({"raw": "raw_record", "code": "country_code"})


def deduplicate_countries(countries: DataFrame) -> DataFrame:
    """Deduplicate accepted country records by code, keeping the first."""
    return keep_first_per_key(countries, ["code"], LISTING_ORDER)


def explode_page_numbers(
    requests: DataFrame, first_page: int, last_page_column: str
) -> DataFrame:
    """Return one row per request and `page_no`, from `first_page` through `last_page_column`.

    Page ranges are repartitioned in blocks, so a very large request isn't expanded by one task.
    """
    block_end = F.least(
        F.col("_block") + (PAGES_PER_BLOCK - 1), F.col(last_page_column)
    )
    block_starts = F.sequence(
        F.lit(first_page), F.col(last_page_column).cast("long"), F.lit(PAGES_PER_BLOCK)
    )
    return (
        requests.filter(F.col(last_page_column) >= first_page)
        .withColumn("_block", F.explode(block_starts))
        .repartition("request_id", "_block")
        .withColumn(
            "page_no", F.explode(F.sequence("_block", block_end).cast("array<int>"))
        )
        .drop("_block")
    )


def find_missing_pages(
    classified_pages: DataFrame, planned_requests: DataFrame | None = None
) -> DataFrame:
    """Return each request's expected pages that have never landed in usable form.

    A planned request with no landed pages is missing its first page. A page that reports too many
    pages also counts as missing. `classified_pages` is read twice, so it should be materialized.
    """
    is_valid = is_usable() & ~has_too_many_pages()
    landed_pages = classified_pages.groupBy("request_id", "page_no").agg(
        F.count("*").alias("attempts"),
        F.max_by("http_status", "page_id").alias("last_status"),
        F.max("page_id").alias("last_page_id"),
        F.bool_or(is_valid).alias("usable"),
    )
    requests = classified_pages.groupBy("request_id").agg(
        F.min_by("indicator_code", "page_id").alias("indicator_code"),
        F.max(F.when(is_valid, F.col("pages_announced")))
        .cast("int")
        .alias("pages_expected"),
    )
    if planned_requests is not None:
        requested_codes = planned_requests.select(
            "request_id", F.col("indicator_code").alias("asked")
        )
        requests = requests.join(requested_codes, "request_id", "full")
        requests = requests.withColumn(
            "indicator_code", F.coalesce("asked", "indicator_code")
        )
    requests = requests.withColumn(
        "pages_expected", F.greatest("pages_expected", F.lit(1))
    )
    return (
        explode_page_numbers(requests, 1, "pages_expected")
        .join(landed_pages, ["request_id", "page_no"], "left")
        .filter(~F.col("usable").eqNullSafe(True))
        .fillna({"attempts": 0})
        .drop("usable", "asked")
    )
