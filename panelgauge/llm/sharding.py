"""Uniform random shuffle into exact-size shards (Gustedt, 2008), using only Spark built-ins.

A random permutation is determined by three things: how many rows each partition sends to each
shard, which rows it sends, and their order within the shard. The counts follow a multivariate
hypergeometric distribution and are sampled from the partition sizes alone. The other two are local
permutations, so each row crosses the network once and each task sorts only its own partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelgauge.llm.columns import bind, evaluate_once
from panelgauge.llm.sampling import hash_to_unit_interval
from panelgauge.runtime import broadcast_if_small, materialize, store

# Number of low bits that `monotonically_increasing_id` uses for the row number in a partition.
ROW_NUMBER_BITS = 33
MAX_BROADCAST_CELLS = 4_000_000

# Redistribute the groups of source partitions across the cluster after this many bisections.
HALVINGS_PER_STAGE = 8


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly, adding a `shard` and a consecutive `slot` index within each shard.

    Shard sizes differ by at most one. Each output partition holds a contiguous slot range of one
    shard, and partitions are ordered by shard and slot. The result is deterministic for a given
    seed and input partitioning. The communication matrix has one cell per partition and shard, so
    limit `shards` to about a thousand.

    Column values are never inspected, so nulls, empty or long texts, ties and duplicates get no
    special handling. Existing `shard` and `slot` columns are replaced. With fewer rows than
    shards, some shards are empty. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    payload_df = rows.drop("shard", "slot")
    temp_cols = [f"_{i}" for i in range(len(payload_df.columns))]
    permuted_df = _permute_partitions(payload_df.toDF(*temp_cols), seed)
    sizes_df = materialize(
        permuted_df.groupBy("source").agg(F.count("*").alias("rows"))
    )
    sources = max(sizes_df.count(), 1)
    matrix_df = sample_communication_matrix(
        sizes_df.withColumn("seed", F.lit(seed)), sources, shards
    )

    # Split each shard into sub-partitions (`lane`), one per reduce task. Choosing a random lane
    # and a random order within it is equivalent to permuting the whole shard.
    lanes_per_shard = math.ceil(sources / shards)
    shard = F.size(F.filter("bounds", lambda bound: bound <= F.col("place"))) - 1
    lane = F.col("shard") * lanes_per_shard + F.pmod(
        _random_bits(seed, "lane"), lanes_per_shard
    ).cast("int")
    assigned_df = (
        permuted_df.join(
            broadcast_if_small(matrix_df, MAX_BROADCAST_CELLS // shards), "source"
        )
        .withColumn("shard", evaluate_once(shard))
        .select(
            *temp_cols,
            "shard",
            lane.alias("lane"),
            _random_bits(seed, "order").alias("order"),
        )
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        assigned_df.groupBy("shard", "lane")
        .count()
        .select("lane", lane_offset.alias("first"))
    )
    slot = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("lane").orderBy("order"))
        - 1
    )
    return (
        assigned_df.join(broadcast_if_small(offsets_df, MAX_BROADCAST_CELLS), "lane")
        .repartitionById(shards * lanes_per_shard, "lane")
        .select(*temp_cols, "shard", slot)
        .toDF(*payload_df.columns, "shard", "slot")
    )


def write_shards(
    rows: DataFrame, output_dir: str, shards: int = 16, seed: int = 0
) -> None:
    """Write shuffled rows to a new directory. In each `shard=n`, file names sort in slot order."""
    shuffled_df = shuffle_into_shards(rows, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled_df.write.parquet(output_dir, partitionBy="shard")


def sample_communication_matrix(
    sizes_df: DataFrame, sources: int, shards: int
) -> DataFrame:
    """For each `seed`, sample how many `rows` each `source` partition sends to each shard.

    `sizes_df` must have at most `sources` rows per seed. A source's rows from `bounds[n]` up to
    `bounds[n + 1]` (exclusive) go to shard `n`. All sources start in one group that must fill every
    shard. Groups are then bisected, sampling the first half's allocation at each step, until each
    contains a single source.
    """
    members = F.sort_array(F.collect_list(F.struct("source", "rows"))).alias("members")
    groups_df = sizes_df.groupBy("seed").agg(members, F.sum("rows").alias("total"))
    even_bounds = F.transform(
        F.sequence(F.lit(0), F.lit(shards)),
        lambda shard: F.call_function("div", shard * F.col("total"), F.lit(shards)),
    )
    groups_df = groups_df.select(
        "seed", "members", evaluate_once(even_bounds).alias("bounds")
    )
    for depth in range((sources - 1).bit_length()):
        if depth and depth % HALVINGS_PER_STAGE == 0:
            groups_df = groups_df.repartition(
                min(2**depth, sources), F.col("members")[0].source
            )
        groups_df = groups_df.select("seed", F.inline(_bisect_group(shards))).filter(
            F.size("members") > 0
        )
    return groups_df.select(
        "seed", F.col("members")[0].source.alias("source"), "bounds"
    )


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, *seed_cols: Column
) -> Column:
    """Sample a hypergeometric variate, deterministically for the given `seed_cols`.

    The population has `total` items, including `successes` successes, and `draws` items are drawn
    without replacement. Uses an exponential race: each candidate count gets an exponential waiting
    time with a rate proportional to its probability, and the argmin is returned. The truncated
    tails have a combined probability below 1e-21.
    """
    mean = successes.cast("double") * draws / F.greatest(total, F.lit(1))
    tail_cutoff = 10 * F.sqrt(mean) + 40
    min_count = F.greatest(
        F.floor(mean - tail_cutoff), draws + successes - total, F.lit(0)
    )
    max_count = F.least(F.ceil(mean + tail_cutoff), successes, draws)

    def make_state(log_rate: Column, log_time: Column, argmin: Column) -> Column:
        return F.struct(
            log_rate.alias("log_rate"), log_time.alias("time"), argmin.alias("winner")
        )

    def update_state(acc: Column, count: Column) -> Column:
        log_time = (
            F.log(-F.log1p(-hash_to_unit_interval(*seed_cols, count))) - acc.log_rate
        )
        numerator = (successes - count).cast("double") * (draws - count)
        denominator = (count + 1).cast("double") * (
            total - successes - draws + count + 1
        )
        argmin = F.when(log_time < acc.time, count).otherwise(acc.winner)
        next_log_rate = acc.log_rate + F.log(numerator / denominator)
        return make_state(next_log_rate, F.least(log_time, acc.time), argmin)

    initial_state = make_state(F.lit(0.0), F.lit(math.inf), min_count)
    return F.aggregate(
        F.sequence(min_count, max_count), initial_state, update_state
    ).winner


def _permute_partitions(rows: DataFrame, seed: int) -> DataFrame:
    """Add each row's partition ID as `source` and a random position within it as `place`.

    The result is persisted so that the counts and any shuffle retries see the same positions.
    """
    row_id = F.monotonically_increasing_id()
    source = F.spark_partition_id().alias("source")
    position = (F.monotonically_increasing_id() % (1 << ROW_NUMBER_BITS)).alias("place")
    permuted_df = rows.withColumn(
        "lot", F.xxhash64(F.lit(seed), row_id)
    ).sortWithinPartitions("lot")
    return store(permuted_df.select(*rows.columns, source, position), "permuted")


def _random_bits(seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit value that is unique to each permuted row."""
    row_id = F.shiftleft(F.col("source").cast("long"), ROW_NUMBER_BITS) + F.col("place")
    return F.xxhash64(F.lit(seed), F.lit(salt), row_id)


def _bisect_group(shards: int) -> Column:
    """Split a group's `members` in half and randomly allocate its `bounds` between the halves."""
    members = F.col("members")
    bounds = F.col("bounds")
    zero = F.lit(0).cast("long")
    midpoint = F.shiftright(F.size(members), 1)
    left = F.slice(members, 1, midpoint)
    right = F.slice(members, midpoint + 1, F.size(members))
    seed_cols = F.col("seed"), members[0].source, F.size(members)

    def sample_bounds(rows: Column) -> Column:
        def append_bound(acc: Column, shard: Column) -> Column:
            capacity = bounds[shard + 1] - bounds[shard]
            remaining = bounds[shards] - bounds[shard]
            count = sample_hypergeometric(
                capacity, remaining, rows - acc[shard], *seed_cols, shard
            )
            return F.array_append(acc, acc[shard] + count)

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(shards - 1)), F.array(zero), append_bound
        )

    def build_halves(left_bounds: Column) -> Column:
        right_bounds = F.zip_with(
            bounds, left_bounds, lambda bound, left_bound: bound - left_bound
        )
        halves = (left, left_bounds), (right, right_bounds)
        return F.array(
            *[F.struct(m.alias("members"), b.alias("bounds")) for m, b in halves]
        )

    return bind(
        bind(
            F.aggregate(left.rows, zero, lambda total, rows: total + rows),
            sample_bounds,
        ),
        build_halves,
    )
