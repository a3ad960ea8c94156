"""Tests for page and record validation. All response bodies, valid or malformed, are synthetic."""

import json

from pyspark.sql import functions as F

from panelgauge.jobs import quarantine
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources import responses, tables
from tests.support import (
    assert_declared_columns,
    assert_same_rows,
    defined,
    run_sql,
    collect_tuples,
)

EXPECTED_PARSE_RESULTS = {
    '[{}, [{"a": 1}, null, 3]]': ("ok", 3),
    ' [ {} ,\n [ {"a": 1, "a": 2} ]\n ] \n': ("ok", 1),
    '[null, [[]], "more"]': ("ok", 1),
    "[]": ("empty", 0),
    "[{}]": ("empty", 0),
    "[{}, null]": ("empty", 0),
    "[{}, [ ]]": ("empty", 0),
    None: ("malformed", None),
    "": ("malformed", None),
    "null": ("malformed", None),
    '"[{}, [1]]"': ("malformed", None),
    '{"0": {}, "1": [1]}': ("malformed", None),
    "[{}, [1]": ("malformed", None),
    "[{}, [1]] and more": ("malformed", None),
    "[{}, [1]]]": ("malformed", None),
    "[{}, [1]], [2]": ("malformed", None),
    '[{},[1]],["end"]] junk': ("malformed", None),
    "[{}, [1,]]": ("malformed", None),
    "[{}, [NaN]]": ("malformed", None),
    "[{}, ['a']]": ("malformed", None),
    '[{}, "[1]"]': ("malformed", None),
    '[{}, "[]"]': ("malformed", None),
    '[{}, "[1]", []]': ("malformed", None),
    '[{}, ""]': ("malformed", None),
    '[{}, "null"]': ("malformed", None),
    "[{}, {}]": ("malformed", None),
    "[{}, 0]": ("malformed", None),
}


def parse_bodies(spark, bodies, status=200):
    rows = [(page_id, status, body) for page_id, body in enumerate(bodies)]
    pages_df = create_local_dataframe(
        spark, rows, "page_id BIGINT, http_status INT, body STRING"
    )
    return responses.classify_pages(pages_df)


def test_classifies_response_bodies(spark):
    actual = collect_tuples(
        parse_bodies(spark, EXPECTED_PARSE_RESULTS).select(
            "body", "verdict", responses.record_count_expr()
        )
    )
    assert {
        body: (verdict, count) for body, verdict, count in actual
    } == EXPECTED_PARSE_RESULTS


def test_non_200_status_fails_page_despite_valid_body(spark):
    for status in (None, 204, 500):
        page_df = parse_bodies(spark, ["[{}, [1]]"], status)
        assert collect_tuples(page_df, "verdict", "listing") == [("failed", None)]


def test_records_get_first_matching_rejection_reason(spark):
    reasons = {
        '{"countryiso3code": "A", "date": 2013, "value": 0}': None,
        '{"country": [{"value": 2}], "countryiso3code": " ", "date": "2022", "value": "1"}': None,
        '{"countryiso3code": "", "date": "x", "value": null}': "no_value",
        "null": "no_value",
        "[1]": "no_value",
        json.dumps('{"countryiso3code": "A", "date": 2013, "value": 0}'): "no_value",
        '{"date": "x", "value": "x"}': "no_code",
        '{"countryiso3code": "A", "date": 2017.0, "value": "x"}': "bad_year",
        '{"countryiso3code": "A", "date": "1999", "value": ""}': "bad_value",
        '{"countryiso3code": "A", "date": "2017", "value": 1e999}': "bad_value",
        '{"countryiso3code": "A", "date": "2017", "value": [1]}': "bad_value",
        '{"countryiso3code": "A", "date": "2012", "value": 1}': "out_of_range",
    }
    parsed_df = responses.parse_observation_records(
        parse_bodies(spark, [f"[{{}}, [{', '.join(reasons)}]]"])
    )
    assert collect_tuples(parsed_df, "record_no", "reason") == list(
        enumerate(reasons.values(), start=1)
    )
    rejected_records = [
        json.loads(raw)
        for (raw,) in collect_tuples(
            responses.get_rejected_records(parsed_df), "raw_record"
        )
    ]
    assert rejected_records == [
        json.loads(raw) for raw, reason in reasons.items() if reason
    ]


def test_rejected_records_preserve_original_numeric_literals(spark):
    object_records = [
        '{"date":1e999,"n":[-0.12345678901234567890123,7],"s":"1e9 \\" 2"}',
        '{"n":1.50}',
    ]
    mixed_records = [*object_records, "12345678901234567890.5", '"3e3"', "true"]
    bodies = [
        f'[{{"pages": 1}}, [{", ".join(records)}]]'
        for records in (object_records, mixed_records)
    ]
    rejected_df = responses.get_rejected_records(
        responses.parse_observation_records(parse_bodies(spark, bodies))
    )
    assert collect_tuples(rejected_df, "raw_record") == list(
        zip(object_records + mixed_records)
    )


def test_large_page_count_is_not_treated_as_single_page(spark):
    counts = ["3000000000", "20000000.0", '"2"']
    pages_df = parse_bodies(spark, [f'[{{"pages": {count}}}, []]' for count in counts])
    assert collect_tuples(pages_df, "pages_announced") == [
        (3_000_000_000,),
        (20_000_000,),
        (2,),
    ]

    pages_df = pages_df.selectExpr(
        "*", "page_id AS request_id", "1 AS page_no", "'A' AS indicator_code"
    )
    missing_by_request = responses.find_missing_pages(pages_df).groupBy("request_id")
    missing_ranges_df = missing_by_request.agg(F.min("page_no"), F.max("page_no"))
    assert_same_rows(missing_ranges_df, [(0, 1, 1), (1, 2, 20_000_000), (2, 2, 2)])


def test_aggregates_are_distinguished_from_countries_by_exact_match(spark):
    records = [
        {"id": "AAA", "name": "Älpha ", "region": {"id": "na", "value": "North"}},
        {"id": "AGG", "region": {"id": "NA"}},
        {"id": "WLD", "region": None},
        {"id": ""},
        {"id": "wld"},
    ]
    parsed_df = responses.parse_country_records(
        parse_bodies(spark, [json.dumps([{}, records])])
    )
    columns = ["record_no", "code", "name", "region", "income_level"]
    accepted_rows = collect_tuples(responses.accepted(parsed_df), *columns)
    assert accepted_rows == [
        (1, "AAA", "Älpha ", "North", None),
        (5, "wld", None, None, None),
    ]
    reasons = collect_tuples(
        responses.get_rejected_records(parsed_df), "country_code", "reason"
    )
    assert reasons == [("AGG", "aggregate"), ("WLD", "aggregate"), ("", "no_code")]


def test_explode_page_numbers_covers_full_range_for_large_requests(spark):
    requests_df = create_local_dataframe(
        spark, [(1, 2500), (2, 1), (3, None), (4, 2)], "request_id INT, n INT"
    )
    page_numbers_df = responses.explode_page_numbers(requests_df, 2, "n").select(
        "request_id", "page_no"
    )
    assert_same_rows(page_numbers_df, [*((1, page) for page in range(2, 2501)), (4, 2)])


def test_rejected_records_are_quarantined_with_raw_json(spark, data_dir, warehouse):
    rejected_df = quarantine.rejected_records(spark, data_dir, warehouse.root)
    assert_declared_columns("rejected_records", rejected_df)
    actual = rejected_df.toArrow()
    assert_same_rows(actual, defined(data_dir, "rejection_reasons"))
    assert warehouse.read(tables.QUARANTINED_RECORDS).count() == actual.num_rows

    bodies = dict(
        collect_tuples(run_sql(data_dir, "SELECT page_id, body FROM indicator_pages"))
    )
    for page_id, record_no, raw in collect_tuples(
        actual, "page_id", "record_no", "raw_record"
    ):
        assert json.loads(raw) == json.loads(bodies[page_id])[1][record_no - 1]


def test_failed_and_malformed_pages_are_quarantined_with_raw_bodies(
    spark, awkward_dir, warehouse
):
    audit_rows = collect_tuples(
        quarantine.response_audit(spark, awkward_dir, warehouse.root)
    )
    bodies = {
        feed: dict(
            collect_tuples(run_sql(awkward_dir, f"SELECT page_id, body FROM {table}"))
        )
        for feed, table in {
            "countries": "country_pages",
            "indicators": "indicator_pages",
        }.items()
    }
    expected = [
        (feed, page_id, verdict, bodies[feed][page_id])
        for feed, page_id, verdict, _ in audit_rows
        if verdict in ("failed", "malformed")
    ]
    assert_same_rows(
        warehouse.read(tables.QUARANTINED_PAGES).drop("http_status"), expected
    )
