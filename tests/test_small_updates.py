"""Tests that small incremental loads scan and shuffle little data, regardless of table size."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelgauge.economy import FEATURES
from panelgauge.errors import DuplicateKeyError
from panelgauge.jobs import maintenance
from panelgauge.operators import keys
from panelgauge.operators.keys import KeySet
from panelgauge.runtime import create_local_dataframe
from panelgauge.sources import files
from panelgauge.sources.tables import DIM_COUNTRY, FACT_ECONOMIC, PANEL_CSV
from panelgauge.streaming.panel import FeedPanel
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    get_executed_plan,
    collect_tuples,
)

STORED_ROW_COUNT = 200_000


@pytest.fixture
def stocked(spark, warehouse):
    ids_df = spark.range(STORED_ROW_COUNT, numPartitions=2)
    fact_exprs = [
        "id",
        "string(id div 4) country_code",
        "'' country_name",
        "int(id % 4) year",
    ]
    with warehouse.publishing() as transaction:
        countries_df = ids_df.selectExpr(
            "string(id) code", "'' name", "'' region", "'' income_level"
        )
        transaction.replace({DIM_COUNTRY: countries_df})
        maintenance._write_deduplicated_facts(
            transaction, ids_df.selectExpr(*fact_exprs, *[f"1D {f}" for f in FEATURES])
        )
    return warehouse


def make_panel(spark, *country_years):
    rows = [(code, "", year, *[2.0] * 6) for code, year in country_years]
    return create_local_dataframe(spark, rows, PANEL_CSV.ddl)


@pytest.mark.parametrize("listed, broadcast", [(200, 10), (1, 10), (0, 0)])
def test_key_set_splits_table_into_matched_and_unmatched_rows(
    spark, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(keys, "MAX_LISTED_VALUES", listed)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast)
    all_keys = [
        (code, year) for code in ("a", "b", "c", "d", None) for year in (1, 2, 3)
    ]
    batch_keys = [("a", 1), ("c", 2), (None, 2)]
    stored_df, batch_df = (
        create_local_dataframe(spark, rows, "code STRING, year INT")
        for rows in (all_keys, batch_keys)
    )
    key_set = KeySet(batch_df.union(batch_df), ["code", "year"])
    assert_same_rows(key_set.matching(stored_df), batch_keys)
    assert_same_rows(key_set.others(stored_df), list(set(all_keys) - set(batch_keys)))
    assert (
        set(batch_keys)
        <= set(collect_tuples(key_set.narrow(stored_df)))
        < set(all_keys)
    )
    assert KeySet(batch_df.limit(0), ["code", "year"]).narrow(stored_df).isEmpty()


def test_single_row_batch_does_not_shuffle_unrelated_rows(spark, stocked, cluster_like):
    countries_df = create_local_dataframe(
        spark, [("NEW", "", "", ""), ("7", "", "", "")], DIM_COUNTRY.ddl
    )

    def load_batches():
        with stocked.publishing() as transaction:
            maintenance.insert_countries(transaction, countries_df)
            maintenance.merge_facts(transaction, make_panel(spark, ("7", 1)))
            maintenance.append_new_facts(
                transaction, make_panel(spark, ("NEW", 1), ("7", 1))
            )
        with pytest.raises(DuplicateKeyError), stocked.publishing() as transaction:
            transaction.append({DIM_COUNTRY: countries_df.limit(1)})

    assert measure_shuffle_bytes(spark, load_batches) < STORED_ROW_COUNT / 10
    assert (
        measure_shuffle_bytes(spark, stocked.read(DIM_COUNTRY).distinct().count)
        > STORED_ROW_COUNT
    )
    assert (
        stocked.read(DIM_COUNTRY).count()
        == stocked.read(FACT_ECONOMIC).count()
        == STORED_ROW_COUNT + 1
    )
    changed_df = (
        stocked.read(FACT_ECONOMIC)
        .filter("life_expectancy = 2")
        .select("id", "country_code")
    )
    assert_same_rows(changed_df, [(29, "7"), (STORED_ROW_COUNT, "NEW")])


@pytest.mark.parametrize("broadcast", [10, 0])
def test_narrow_and_remainder_cover_each_row_exactly_once(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast)
    all_keys = [(code, year) for code in ("a", "b", "c", None) for year in (1, 2, None)]
    stored_df = create_local_dataframe(spark, all_keys, "code STRING, year INT")
    key_set = KeySet(
        stored_df.filter("(code = 'a' AND year = 1) OR code = 'c'"), ["code", "year"]
    )
    assert_same_rows(
        key_set.narrow(stored_df).union(key_set.remainder(stored_df)), all_keys
    )


def test_batch_above_broadcast_threshold_shuffles_fact_table_once(
    spark, stocked, cluster_like, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_LISTED_VALUES", 0)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 2)
    batch_df = make_panel(spark, ("0", 0), ("7", 1), ("7", 2), ("99", 3), ("8-NEW", 1))
    repartitioned_df = stocked.read(FACT_ECONOMIC).repartition("country_code", "year")
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, repartitioned_df.write.format("noop").mode("append").save
    )
    with stocked.publishing() as transaction:
        assert (
            measure_shuffle_bytes(
                spark, lambda: maintenance.merge_facts(transaction, batch_df)
            )
            < 1.3 * single_shuffle_bytes
        )

    facts_df = stocked.read(FACT_ECONOMIC)
    assert (
        facts_df.count()
        == facts_df.select("id").distinct().count()
        == STORED_ROW_COUNT + 1
    )
    changed_ids = collect_tuples(facts_df.filter("life_expectancy = 2"), "id")
    assert sorted(changed_ids) == list(zip([0, 29, 30, 399, STORED_ROW_COUNT]))


def test_append_reads_only_parquet_footers_of_other_year_partitions(spark, stocked):
    # Corrupt the Parquet data pages in the other year partitions so that reading them would fail.
    root = Path(stocked.root.removeprefix("file:"))
    for path in root.glob("fact_economic/*/year=[023]/part-*"):
        content = path.read_bytes()
        fs, hadoop_path = files.resolve_hadoop_path(spark, str(path))
        stream = fs.create(hadoop_path, True)
        stream.write(content[:4] + bytes(2000) + content[2004:])
        stream.close()

    with stocked.publishing() as transaction:
        maintenance.append_new_facts(transaction, make_panel(spark, ("NEW", 1)))
    appended_df = stocked.read(FACT_ECONOMIC).filter(
        "year = 1 AND country_code = 'NEW'"
    )
    assert collect_tuples(appended_df, "id") == [(STORED_ROW_COUNT,)]
    max_id_df = files.read_max_from_footers(
        spark, transaction.paths(FACT_ECONOMIC), "id"
    )
    assert "PushedAggregation: [MAX(id)]" in get_executed_plan(max_id_df)
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_selective_country_lookup_skips_most_rows_of_large_cell_store(spark, warehouse):
    store = FeedPanel("cells", buckets=1)
    row_count = 5_000_000
    null_features = [
        F.lit(None).cast(store.table.schema[name].dataType).alias(name)
        for name in FEATURES
    ]
    country_code = F.lpad(F.hex("id"), 6, "0").alias("country_code")
    with warehouse.publishing() as transaction:
        store.merge(
            transaction,
            spark.range(row_count).select(
                country_code, F.lit(1).alias("year"), *null_features
            ),
        )
    batch_df = spark.range(0, row_count, row_count // 50).select(country_code)
    assert store.cells_of(transaction, batch_df).count() == 50

    filtered_df = transaction.read(store.table).filter(
        KeySet(batch_df, ["country_code"])._filter
    )
    filtered_df.collect()
    scan_metrics = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
    )
    assert scan_metrics.apply("numOutputRows").value() < row_count / 4
