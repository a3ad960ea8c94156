"""Tests for shuffling into shards: exact sizes, row integrity and sampling distributions."""

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelgauge.llm import sharding
from panelgauge.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from panelgauge.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def assert_matches_distribution(observed: Counter, expected: dict) -> None:
    """Run a chi-squared goodness-of-fit test with a threshold of about five standard deviations."""
    assert set(observed) <= set(expected)
    scale = observed.total() / sum(expected.values())
    dof = len(expected) - 1
    chi_squared = sum(
        (observed[key] - n * scale) ** 2 / (n * scale) for key, n in expected.items()
    )
    assert chi_squared < dof + 5 * math.sqrt(2 * dof)


def assert_balanced_shards(positions: list[tuple], n_shards: int) -> None:
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (n, slot) for n in range(n_shards) for slot in range(sizes[n])
    ]
    assert np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_preserves_edge_case_and_duplicate_rows_in_balanced_shards(spark, shards):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "again")] * 12]
    docs = make_documents_df(
        spark, rows, shard="old", slot="old", source="mine", lane="mine", _0="mine"
    )
    actual = shuffle_into_shards(docs, shards).toArrow()
    assert_same_rows(
        actual.drop_columns(["shard", "slot"]), [(*row, *["mine"] * 3) for row in rows]
    )
    assert_balanced_shards(collect_tuples(actual, "shard", "slot"), shards)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        shuffle_into_shards(make_documents_df(spark, []), shards=0)


def test_samples_are_hypergeometric_for_small_and_large_populations(spark):
    def draw_samples(n_successes, population_size, n_draws, n_samples):
        params = (
            F.lit(size).cast("long") for size in (n_successes, population_size, n_draws)
        )
        samples_df = spark.range(n_samples).select(
            sample_hypergeometric(*params, F.col("id"))
        )
        return [n for (n,) in collect_tuples(samples_df)]

    expected_weights = {n: math.comb(7, n) * math.comb(5, 6 - n) for n in range(1, 7)}
    assert_matches_distribution(
        Counter(draw_samples(7, 12, 6, 20_000)), expected_weights
    )
    large_population_samples = np.array(draw_samples(10**9, 10**12, 10**7, 500))
    assert large_population_samples.mean() == pytest.approx(10_000, abs=20)
    assert large_population_samples.std() == pytest.approx(100, abs=15)


def test_communication_matrix_matches_permutation_distribution(spark):
    source_partitions = [0, 0, 0, 1, 2, 2, 2]
    shard_by_position = [0, 0, 1, 1, 2, 2, 2]

    def build_matrix(permutation):
        cells = Counter(zip(permutation, shard_by_position))
        return tuple(cells[source, shard] for source in range(3) for shard in range(3))

    sizes = [
        (seed, *size)
        for seed in range(6000)
        for size in Counter(source_partitions).items()
    ]
    sizes = create_local_dataframe(spark, sizes, "seed INT, source INT, rows BIGINT")
    matrices_df = sample_communication_matrix(sizes, sources=3, shards=3)
    counts = (
        np.diff([bounds for *_, bounds in sorted(collect_tuples(matrices_df))])
        .reshape(-1, 9)
        .tolist()
    )
    assert_matches_distribution(
        Counter(map(tuple, counts)),
        Counter(map(build_matrix, permutations(source_partitions))),
    )


def test_output_position_is_independent_of_input_position(
    spark, cluster_like, monkeypatch
):
    # Skew the input so that one partition holds a third of the rows.
    skewed_df = spark.range(8000, numPartitions=1).union(
        spark.range(8000, 24_003, numPartitions=12)
    )
    shuffled_df = shuffle_into_shards(skewed_df, shards=4, seed=5)
    plan = get_executed_plan(shuffled_df)
    actual = collect_tuples(shuffled_df)
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert_balanced_shards([row[1:] for row in actual], 4)
    assert actual == sorted(actual, key=lambda row: row[1:])

    ids = np.array([row[0] for row in actual])
    cells = Counter(zip(ids * 24 // len(ids), np.arange(len(ids)) * 24 // len(ids)))
    assert_matches_distribution(cells, dict.fromkeys(np.ndindex(24, 24), 1))
    assert (np.diff(ids) > 0).mean() == pytest.approx(0.5, abs=0.01)

    monkeypatch.setattr(sharding, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(sharding, "HALVINGS_PER_STAGE", 2)
    assert collect_tuples(shuffle_into_shards(skewed_df, shards=4, seed=5)) == actual
    assert collect_tuples(shuffle_into_shards(skewed_df, shards=4, seed=6)) != actual


def test_shard_files_are_ordered_by_slot(spark, tmp_path):
    sharding.write_shards(
        spark.range(100, numPartitions=6), str(tmp_path / "shards"), shards=2
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(files) == 3 and slots == list(range(50))
