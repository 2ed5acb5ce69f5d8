"""Uniformly shuffle rows into shards of exact sizes using a hypergeometric communication matrix (Gustedt, 2003).

Rows are hash-partitioned, and each shard is split into lanes (contiguous ranges of known size) so that no task has
to hold a whole shard. Under a uniform permutation, the row counts sent from each partition to each lane follow a
multivariate hypergeometric distribution. That matrix is sampled first. Each partition then permutes its rows and
sends the sampled number to each lane, and each lane permutes the rows it receives. Partitions are defined by a
hash of the key rather than by files, so the result does not depend on the input's storage layout.

All steps, including the sampling, are implemented as column expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.llm.text import bind_once
from claimloom.session import checkpoint, get_shuffle_partitions

_MIN_PARTITIONS = 64

# A partition is skewed if it exceeds twice the mean size by this many rows, which takes duplicate keys, not chance.
_SKEW_THRESHOLD = 100

# Width of Stadlober's hat function (the rejection sampling envelope): slope * standard deviation + base.
_HAT_SLOPE = 2 * math.sqrt(2 / math.e)
_HAT_BASE = 3 - 2 * math.sqrt(3 / math.e)

# The acceptance rate is over 20%, so fewer than one in 10 ** 15 samples exhausts all attempts.
_MAX_SAMPLING_ATTEMPTS = 160

# The largest integer whose factorial fits in a long.
_MAX_EXACT_FACTORIAL = 20

# Repartition after this many levels of matrix splitting to spread the work across the cluster.
_LEVELS_PER_STAGE = 4


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single JSON string, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]


def _pad_to_power_of_two(values: Sequence[int], levels: int) -> list[int]:
    return [*values, *[0] * (2**levels - len(values))]


def _seeded_uniform(*seeds: Column) -> Column:
    """Return a uniform value in the open interval (0, 1), derived deterministically from the seeds."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def _stirling_error(n: Column) -> Column:
    """Return the error term of Stirling's approximation to ``log(n!)``."""
    x = n + 1.0
    exact_error = (
        F.log(F.factorial(n)) - (x - 0.5) * F.log(x) + x - math.log(math.tau) / 2
    )
    return F.when(n <= _MAX_EXACT_FACTORIAL, exact_error).otherwise(
        (1 / 12 - 1 / 360 / (x * x)) / x
    )


def _log_factorial_ratio(n: Column, step: Column) -> Column:
    """Compute ``log((n + step)! / n!)`` in a form that is numerically stable for ``n`` in the billions."""
    approximation = (n + step + 0.5) * F.log1p(step / (n + 1)) + step * (
        F.log(n + 1) - 1
    )
    return approximation + _stirling_error(n + step) - _stirling_error(n)


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the population's ``successes`` are among ``draws`` taken from ``total`` without replacement.

    All arguments are long columns. Uses ratio-of-uniforms rejection sampling (Stadlober, 1990), which is exact and
    takes a few attempts regardless of the population size.
    """
    p = successes / total
    width = (
        _HAT_SLOPE * F.sqrt(draws * p * (1 - p) * (total - draws) / (total - 1) + 0.5)
        + _HAT_BASE
    )
    lower = F.greatest(F.lit(0), draws + successes - total)
    upper = F.least(successes, draws)
    mode = F.floor((draws + 1) / (total + 2) * (successes + 1))
    # Outcomes are steps from the mode. Each step changes every cell of the 2x2 contingency table (success by drawn).
    cells = F.array(
        mode, successes - mode, draws - mode, total - successes - draws + mode
    )
    signs = (1, -1, -1, 1)
    hat_params = F.struct(
        (draws * p + 0.5 - mode).alias("centre"),
        width.alias("width"),
        cells.alias("cells"),
    )

    def try_sample(hat: Column, attempt: Column) -> Column:
        u = _seeded_uniform(seed, attempt)
        v = _seeded_uniform(seed, -attempt) - 0.5

        def accept_or_reject(step: Column) -> Column:
            log_terms = F.zip_with(
                hat["cells"],
                _long_array_literal(signs),
                lambda n, sign: _log_factorial_ratio(n, sign * step),
            )
            neg_log_ratio = F.aggregate(log_terms, F.lit(0.0), lambda acc, x: acc + x)
            return F.when(
                step.between(lower - mode, upper - mode)
                & (neg_log_ratio <= -2 * F.log(u)),
                step,
            )

        return bind_once(
            F.floor(hat["centre"] + hat["width"] * v / u), accept_or_reject
        )

    def sample_until_accepted(hat: Column) -> Column:
        attempts = _long_array_literal(range(1, _MAX_SAMPLING_ATTEMPTS + 1))
        initial = F.lit(None).cast("long")
        return F.aggregate(
            attempts,
            initial,
            lambda acc, attempt: F.coalesce(acc, try_sample(hat, attempt)),
        )

    return F.when(lower == upper, lower).otherwise(
        mode + F.coalesce(bind_once(hat_params, sample_until_accepted), F.lit(0))
    )


def _sample_multivariate_hypergeometric(
    counts: Column, levels: int, draws: Column, seed: Column
) -> Column:
    """Sample the number of draws from each of ``2 ** levels`` categories, in time linear in the category count.

    Builds a binary sum tree over adjacent categories, then splits the draws from the top down.
    """

    def prepend_parent_level(tree: Column, _: Column) -> Column:
        pair_starts = F.sequence(F.lit(0), F.size(tree[0]) - 2, F.lit(2))
        return F.array_prepend(
            tree, F.transform(pair_starts, lambda i: tree[0][i] + tree[0][i + 1])
        )

    def split_level(parent_draws: Column, level: Column) -> Column:
        def split_node(node_draws: Column, i: Column) -> Column:
            left, right = level[2 * i], level[2 * i + 1]
            left_draws = sample_hypergeometric(
                left, left + right, node_draws, F.xxhash64(seed, F.size(level), i)
            )
            return bind_once(left_draws, lambda n: F.array(n, node_draws - n))

        return F.flatten(F.transform(parent_draws, split_node))

    tree = F.aggregate(
        _long_array_literal(range(1, levels)), F.array(counts), prepend_parent_level
    )
    return F.aggregate(tree, F.array(draws), split_level)


def communication_matrix(
    spark: SparkSession,
    partition_sizes: Sequence[int],
    lane_sizes: Sequence[int],
    seed: int,
) -> DataFrame:
    """Sample the row ``counts`` sent from each non-empty ``partition`` to each lane, given the marginal totals.

    The lane totals are split recursively between the two halves of the partition range. Splits on the same level
    are independent and run in parallel. The cost is one sample per matrix cell.
    """
    levels = (len(partition_sizes) - 1).bit_length()
    lane_levels = max(len(lane_sizes) - 1, 1).bit_length()
    row_offsets = _long_array_literal(
        accumulate(_pad_to_power_of_two(partition_sizes, levels), initial=0)
    )

    def make_range(first: Column, width: Column, counts: Column) -> Column:
        return F.struct(
            first.alias("partition"), width.alias("width"), counts.alias("counts")
        )

    def split_range(parent: Column) -> Column:
        first = parent["partition"]
        half = F.shiftright(parent["width"], 1)
        counts = parent["counts"]

        def make_children(left_counts: Column) -> Column:
            right_counts = F.zip_with(counts, left_counts, lambda a, b: a - b)
            return F.array(
                make_range(first, half, left_counts),
                make_range(first + half, half, right_counts),
            )

        draws = row_offsets[first + half] - row_offsets[first]
        split_seed = F.xxhash64(F.lit(seed), first, half)
        return bind_once(
            _sample_multivariate_hypergeometric(counts, lane_levels, draws, split_seed),
            make_children,
        )

    initial = F.array(F.struct("partition", "width", "counts"))
    steps = F.array_repeat(F.lit(0), F.col("steps"))
    subranges = F.aggregate(
        steps, initial, lambda acc, _: F.flatten(F.transform(acc, split_range))
    )
    root_range = make_range(
        F.lit(0),
        F.lit(2**levels),
        _long_array_literal(_pad_to_power_of_two(lane_sizes, lane_levels)),
    )
    ranges = spark.range(1, numPartitions=1).select(F.inline(F.array(root_range)))
    for level in range(0, levels, _LEVELS_PER_STAGE):
        if level:
            num_tasks = min(2**level, get_shuffle_partitions(spark))
            ranges = ranges.repartitionById(
                num_tasks, F.shiftright("partition", levels - level)
            )
        ranges = ranges.withColumn(
            "steps", F.lit(min(_LEVELS_PER_STAGE, levels - level))
        )
        ranges = ranges.select(F.inline(subranges)).filter(F.array_max("counts") > 0)
    return ranges.select(
        "partition", F.slice("counts", 1, len(lane_sizes)).alias("counts")
    )


def _assign_partitions(
    keyed_df: DataFrame, num_partitions: int
) -> tuple[DataFrame, list[int]]:
    """Return the rows with a ``partition`` assigned by ``key``, and the partition sizes. Salts skewed partitions."""
    partition = F.pmod("key", F.lit(num_partitions)).cast("int")

    def get_partition_sizes(df: DataFrame) -> list[int]:
        counts = dict(df.groupBy(partition).count().collect())
        return [counts.get(i, 0) for i in range(num_partitions)]

    partition_sizes = get_partition_sizes(keyed_df)
    max_size = 2 * sum(partition_sizes) / num_partitions + _SKEW_THRESHOLD
    if skewed_partitions := [
        i for i, size in enumerate(partition_sizes) if size > max_size
    ]:
        is_skewed = partition.isin(skewed_partitions)
        salted_key = F.xxhash64("key", F.monotonically_increasing_id())
        keyed_df = keyed_df.filter(~is_skewed).union(
            checkpoint(keyed_df.filter(is_skewed).withColumn("key", salted_key))
        )
        partition_sizes = get_partition_sizes(keyed_df)
    return keyed_df.withColumn("partition", partition), partition_sizes


def _assign_lanes(partitioned_df: DataFrame, matrix: DataFrame) -> DataFrame:
    """Permute each partition and assign each row the ``lane`` that the matrix specifies for its ``position``.

    To avoid a join, matrix cells are unioned with the data as marker rows at their start positions.
    """
    window = Window.partitionBy("partition")
    cells = matrix.select(
        "partition", F.posexplode("counts").alias("lane", "count")
    ).filter("count > 0")
    start = F.sum("count").over(window.orderBy("lane")) - F.col("count")
    combined_df = partitioned_df.unionByName(
        cells.select("partition", "lane", start.alias("position")),
        allowMissingColumns=True,
    )

    # Row numbers give duplicate keys independent positions. Ordering by content keeps them stable on task retries.
    content_hash = F.xxhash64(F.col("row").cast("string"))
    numbered_df = combined_df.withColumn(
        "number", F.row_number().over(window.orderBy("lane", "key", content_hash))
    )
    shuffle_window = window.orderBy("lane", F.xxhash64("key", "number"), "number")
    positioned_df = numbered_df.withColumn(
        "position", F.coalesce("position", F.row_number().over(shuffle_window) - 1)
    )
    fill_window = window.orderBy("position", F.isnull("lane")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return positioned_df.withColumn("lane", F.max("lane").over(fill_window)).filter(
        "key IS NOT NULL"
    )


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    partition_rows: int = 500_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it. Shard sizes differ by at most one.

    The assignment is deterministic for the same keys and seed. A task sorts at most about ``partition_rows`` rows at
    a time, and one count per partition is collected to the driver. ``df`` is scanned twice; the first scan reads
    only the ``key`` columns.

    Null and duplicate keys are shuffled like any other, but if a hot key skews its partition, the assignment also
    depends on input order. With fewer rows than shards, the last shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    total_rows = df.count()
    num_partitions = max(_MIN_PARTITIONS, math.ceil(total_rows / partition_rows))
    lanes_per_shard = math.ceil(num_partitions / shards)
    lanes = [
        _split_evenly(size, lanes_per_shard)
        for size in _split_evenly(total_rows, shards)
    ]
    lane_sizes = [size for shard in lanes for size in shard]
    lane_starts = [
        start for shard in lanes for start in accumulate(shard[:-1], initial=0)
    ]

    row = F.struct("*").dropFields("shard", "slot")
    partitioned_df, partition_sizes = _assign_partitions(
        df.select(row.alias("row"), F.xxhash64(F.lit(seed), *key).alias("key")),
        num_partitions,
    )
    assigned_df = _assign_lanes(
        partitioned_df,
        communication_matrix(df.sparkSession, partition_sizes, lane_sizes, seed),
    )

    shuffle_window = Window.partitionBy("lane").orderBy(
        F.xxhash64("position", "key"), "partition", "position"
    )
    return assigned_df.select(
        "row.*",
        F.expr(f"int(lane div {lanes_per_shard}) AS shard"),
        (
            _long_array_literal(lane_starts)[F.col("lane")]
            + F.row_number().over(shuffle_window)
            - 1
        ).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
