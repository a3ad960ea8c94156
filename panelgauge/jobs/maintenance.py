"""Incremental loads for the country dimension and the fact table.

Input tables are never modified: a job copies one into the warehouse on first use and updates that
copy. Every load is idempotent. With `repeat`, an entry point verifies this by replaying its batch,
and publishes only if the replay changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelgauge.economy import COUNTRIES
from panelgauge.errors import PanelError
from panelgauge.jobs import exports
from panelgauge.operators.keys import KeySet, add_row_numbers, require_unique
from panelgauge.operators.merge import (
    filter_changed_rows,
    merge_panels,
    filter_new_rows,
)
from panelgauge.operators.periods import get_distinct_periods
from panelgauge.plans.deliveries import parse_entities, wide_panel
from panelgauge.runtime import materialize
from panelgauge.sources import files
from panelgauge.sources.facts import get_current_rows, normalize_missing_values
from panelgauge.sources.responses import deduplicate_countries
from panelgauge.sources.tables import DIM_COUNTRY, FACT_ECONOMIC, Table, read_input
from panelgauge.sources.warehouse import Transaction, Warehouse

# Holds a digest of the fact table's folders when it was last known unique by country and year.
UNIQUENESS_MARKER = "unique:fact_economic"


def dimension_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `add_listed_countries` on a new warehouse with the idempotency check enabled."""
    return add_listed_countries(spark, data_dir, repeat=True)


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `append_feed` on a new warehouse with the idempotency check enabled."""
    return append_feed(spark, data_dir, repeat=True)


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `merge_feed` on a new warehouse with the idempotency check enabled."""
    return merge_feed(spark, data_dir, repeat=True)


def add_listed_countries(
    spark: SparkSession, data_dir: str, root: str | None = None, *, repeat: bool = False
) -> DataFrame:
    """Insert newly listed countries into the dimension; return it with an `inserted` flag."""
    warehouse = bootstrap_table(Warehouse(spark, root), data_dir, DIM_COUNTRY)
    countries = materialize(deduplicate_countries(parse_entities(spark, data_dir)))
    with exports.publishing(warehouse) as txn:
        inserted = insert_countries(txn, countries)
        if repeat:
            _assert_idempotent(insert_countries(txn, countries))
    inserted_flags = inserted.select("code", F.lit(True).alias("inserted"))
    return (
        txn.read(DIM_COUNTRY)
        .join(inserted_flags, "code", "left")
        .fillna({"inserted": False})
    )


def append_feed(
    spark: SparkSession, data_dir: str, root: str | None = None, *, repeat: bool = False
) -> DataFrame:
    """Append the feed's new country-years to the fact table; return it with an `appended` flag."""
    warehouse = bootstrap_table(Warehouse(spark, root), data_dir, FACT_ECONOMIC)
    batch = materialize(wide_panel(spark, data_dir))
    with exports.publishing(warehouse) as txn:
        first_new_id = _next_id(txn)
        append_new_facts(txn, batch)
        if repeat:
            _assert_idempotent(append_new_facts(txn, batch))
    facts = normalize_missing_values(txn.read(FACT_ECONOMIC))
    return facts.withColumn("appended", F.col("id") >= first_new_id)


def merge_feed(
    spark: SparkSession, data_dir: str, root: str | None = None, *, repeat: bool = False
) -> DataFrame:
    """Upsert the feed's observations into the fact table; return it with each row's `outcome`."""
    warehouse = bootstrap_deduplicated_facts(Warehouse(spark, root), data_dir)
    batch = materialize(wide_panel(spark, data_dir))
    require_unique(batch, COUNTRIES.key, "the batch")
    with exports.publishing(warehouse) as txn:
        changed = merge_facts(txn, batch)
        if repeat:
            _assert_idempotent(merge_facts(txn, batch))
    return (
        txn.read(FACT_ECONOMIC)
        .join(changed.select(*COUNTRIES.key, "outcome"), COUNTRIES.key, "left")
        .fillna({"outcome": "unchanged"})
        .select(*COUNTRIES.columns, "outcome")
    )


def bootstrap_table(warehouse: Warehouse, data_dir: str, table: Table) -> Warehouse:
    """Initialize a table as a copy of the input table, unless it already exists in the warehouse."""
    if not warehouse.current().has(table):
        with warehouse.publishing() as txn:
            txn.create([table])
            txn.replace({table: read_input(warehouse.spark, data_dir, table)})
    return warehouse


def bootstrap_deduplicated_facts(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Initialize the fact table like `bootstrap_table`, dropping rows superseded by a reload."""
    if not warehouse.current().has(FACT_ECONOMIC):
        with warehouse.publishing() as txn:
            txn.create([FACT_ECONOMIC])
            _write_deduplicated_facts(
                txn, read_input(warehouse.spark, data_dir, FACT_ECONOMIC)
            )
    return warehouse


def insert_countries(txn: Transaction, countries: DataFrame) -> DataFrame:
    """Append and return the countries with a new code, leaving existing rows unchanged."""
    new_rows = materialize(
        filter_new_rows(countries, txn.read(DIM_COUNTRY), DIM_COUNTRY.key)
    )
    if not new_rows.isEmpty():
        txn.append({DIM_COUNTRY: new_rows})
    return new_rows


def append_new_facts(txn: Transaction, batch: DataFrame) -> DataFrame:
    """Append and return the panel rows with a new (country, year) key.

    Ids continue from the highest existing id, in key order and without gaps. Only the keys in the
    batch's years and the file footers are read from the existing facts.
    """
    new_rows = materialize(
        filter_new_rows(batch, txn.read(FACT_ECONOMIC), COUNTRIES.key)
    )
    if not new_rows.isEmpty():
        txn.append(
            {
                FACT_ECONOMIC: add_row_numbers(
                    new_rows, COUNTRIES.key, start=_next_id(txn)
                )
            }
        )
    return new_rows


def merge_facts(txn: Transaction, batch: DataFrame) -> DataFrame:
    """Upsert a panel into the current facts, and return the changed rows with their `outcome`.

    Existing rows keep their ids. Only rows matching a batch key are merged, and only changed year
    partitions are rewritten. No existing row is shuffled twice, regardless of batch size. Facts
    written by another job are deduplicated once before the merge.
    """
    if txn.marks.get(UNIQUENESS_MARKER) != _facts_digest(txn):
        _write_deduplicated_facts(txn, txn.read(FACT_ECONOMIC))
    existing = txn.read(FACT_ECONOMIC)
    batch_keys = KeySet(batch, COUNTRIES.key)
    merged = materialize(merge_panels(batch_keys.narrow(existing), batch, COUNTRIES))
    changed = filter_changed_rows(merged)
    if years := get_distinct_periods(changed, "year"):
        inserts = changed.filter(F.isnull("id")).drop("id")
        inserts_with_ids = add_row_numbers(inserts, COUNTRIES.key, start=_next_id(txn))
        upserts = (
            changed.filter(F.isnotnull("id"))
            .unionByName(inserts_with_ids)
            .drop("outcome")
        )
        unchanged = merged.filter(F.col("outcome") == "unchanged").drop("outcome")
        unchanged = batch_keys.remainder(existing).unionByName(unchanged)
        # A key containing a null never matches in the merge, but still replaces the existing row.
        null_keys = KeySet(
            changed.filter(F.isnull("country_code") | F.isnull("year")), COUNTRIES.key
        )
        retained = null_keys.others(unchanged.filter(F.col("year").isin(years)))
        txn.replace_partitions(FACT_ECONOMIC, years, retained.unionByName(upserts))
        txn.marks[UNIQUENESS_MARKER] = _facts_digest(txn)
    return changed


def _write_deduplicated_facts(txn: Transaction, facts: DataFrame) -> None:
    txn.replace({FACT_ECONOMIC: get_current_rows(facts)})
    txn.marks[UNIQUENESS_MARKER] = _facts_digest(txn)


def _facts_digest(txn: Transaction) -> str:
    return hashlib.sha256(" ".join(txn.paths(FACT_ECONOMIC)).encode()).hexdigest()


def _next_id(txn: Transaction) -> int:
    if not (paths := txn.paths(FACT_ECONOMIC)):
        return 1
    return (
        files.read_max_from_footers(txn.warehouse.spark, paths, "id").collect()[0][0]
        or 0
    ) + 1


def _assert_idempotent(replay_changes: DataFrame) -> None:
    if count := replay_changes.count():
        raise PanelError(
            f"loading the batch again changed {count} rows; nothing is published"
        )
