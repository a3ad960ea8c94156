"""Tests for warehouse publishing and for CSV and database round trips."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelgauge.errors import (
    DuplicateKeyError,
    MissingTableError,
    PublishConflictError,
    SchemaMismatchError,
)
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources.tables import Table
from panelgauge.sources.warehouse import Warehouse
from tests.awkward import COUNTRY_NAMES
from tests.support import assert_same_rows, collect_tuples

SALES = Table("sales", "year INT, item STRING", key=("item",), partition_by=("year",))
NOTES = Table("notes", "year INT, item STRING")
TEXTS = Table(
    "texts", "first STRING, id BIGINT, x DOUBLE, last STRING", file_format="csv"
)

# Synthetic edge cases for CSV writers and readers.
EDGE_CASE_TEXTS = [*COUNTRY_NAMES, '"', '""', '\\"', ",", "\r", "\n", "\r\n"]
EDGE_CASE_TEXTS += ["\ufeffmark", "\0", '"\0', " \t", "#", "first"]
EDGE_CASE_NUMBERS = [0.1 + 0.2, -1.7976931348623157e308, 5e-324, 2e-3, 1e23, None]


def rows(spark, *values):
    return create_local_dataframe(spark, values, SALES.ddl)


def publish(warehouse, dfs_by_table):
    with warehouse.publishing() as draft:
        draft.create(dfs_by_table)
        draft.replace(dfs_by_table)


def test_replace_and_append_are_visible_by_path_and_table_name(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(SALES)
    publish(warehouse, {SALES: rows(spark, (2000, "old"))})
    initial_release = warehouse.current()
    publish(warehouse, {SALES: rows(spark, (2001, "a"))})
    with warehouse.publishing() as draft:
        draft.append({SALES: rows(spark, (2001, "b"), (2002, "c"))})

    expected = [(2001, "a"), (2001, "b"), (2002, "c")]
    assert_same_rows(Warehouse(spark, warehouse.root).read(SALES), expected)
    assert_same_rows(spark.sql(f"SELECT * FROM {warehouse.sql_name(SALES)}"), expected)
    assert_same_rows(initial_release.read(SALES), [(2000, "old")])
    assert warehouse.superseded() == initial_release.folders


def test_replace_can_read_from_target_table(spark, warehouse):
    publish(warehouse, {SALES: rows(spark, (2000, "a"), (2001, "b"))})
    publish(warehouse, {SALES: warehouse.read(SALES).filter("year > 2000")})
    assert_same_rows(warehouse.read(SALES), [(2001, "b")])


def test_empty_tables_preserve_schema(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.create([SALES, NOTES])
        draft.replace({SALES: rows(spark)})
    for table in (SALES, NOTES):
        for actual_df in (
            warehouse.read(table),
            spark.table(warehouse.sql_name(table)),
        ):
            assert (
                actual_df.dtypes == [("year", "int"), ("item", "string")]
                and actual_df.isEmpty()
            )


def test_failed_draft_leaves_tables_unchanged(spark, warehouse):
    publish(
        warehouse, {SALES: rows(spark, (2000, "a")), NOTES: rows(spark, (2000, "note"))}
    )
    with pytest.raises(DuplicateKeyError), warehouse.publishing() as draft:
        draft.replace({NOTES: rows(spark, (2001, "new"))})
        draft.append({SALES: rows(spark, (2001, "a"))})
    with pytest.raises(
        SchemaMismatchError, match="year int"
    ), warehouse.publishing() as draft:
        draft.replace(
            {
                SALES: create_local_dataframe(
                    spark, [("2001", "b")], "year STRING, item STRING"
                )
            }
        )
    assert_same_rows(warehouse.read(SALES), [(2000, "a")])
    assert_same_rows(spark.table(warehouse.sql_name(NOTES)), [(2000, "note")])


def test_concurrent_publish_raises_conflict(spark, warehouse):
    with pytest.raises(PublishConflictError), warehouse.publishing() as stale_draft:
        stale_draft.replace({NOTES: rows(spark, (1, "slow"))})
        publish(warehouse, {NOTES: rows(spark, (1, "fast"))})
    assert_same_rows(warehouse.read(NOTES), [(1, "fast")])


def test_attach_registers_tables_in_another_database(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    publish(Warehouse(spark, root), {SALES: rows(spark, (2000, "a"))})
    Warehouse(spark, root, database="attached").attach([SALES])
    assert_same_rows(spark.sql("SELECT * FROM attached.sales"), [(2000, "a")])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@example(EDGE_CASE_TEXTS)
@given(st.lists(st.text('",\\\n\r\t #aé\0') | st.text(), min_size=40, max_size=80))
def test_csv_round_trip_is_lossless_except_empty_strings_become_null(spark, texts):
    input_rows = [
        (text, n, EDGE_CASE_NUMBERS[n % len(EDGE_CASE_NUMBERS)], text)
        for n, text in enumerate(texts)
    ]
    with Warehouse(spark).publishing() as draft:
        draft.replace({TEXTS: create_local_dataframe(spark, input_rows, TEXTS.ddl)})
    actual = sorted(collect_tuples(draft.read(TEXTS)), key=lambda row: row[1])
    assert actual == [
        (text or None, n, x, text or None) for text, n, x, _ in input_rows
    ]
