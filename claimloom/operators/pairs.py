"""Exact co-occurrence counts that avoid exploding a wide group into all of its pairs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.columns import union_by_name
from claimloom.operators.joins import checkpoint_for_lookup, lookup_join
from claimloom.session import checkpoint, checkpoint_with_metrics

_MASK_BITS = 63

# A group with more items than this generates too many pairs for a single task.
_WIDE_GROUP_THRESHOLD = 200


def _count_pairs(baskets_df: DataFrame, has_wide_groups: bool) -> DataFrame:
    """Count the sorted ``items`` arrays that contain each pair ``item_a`` < ``item_b``."""

    def explode_with_suffixes(df: DataFrame) -> DataFrame:
        exploded_df = df.select("items", F.posexplode("items").alias("place", "item_a"))
        return exploded_df.select(
            "item_a",
            F.slice("items", F.col("place") + 2, F.size("items")).alias("later"),
        )

    is_wide = F.size("items") > _WIDE_GROUP_THRESHOLD
    suffixes_df = explode_with_suffixes(baskets_df.filter(~is_wide))
    if has_wide_groups:
        suffixes_df = suffixes_df.union(
            explode_with_suffixes(baskets_df.filter(is_wide)).hint("rebalance")
        )
    return (
        suffixes_df.select("item_a", F.explode("later").alias("item_b"))
        .groupBy("item_a", "item_b")
        .count()
    )


def find_frequent_pairs(
    df: DataFrame, group_column: str, item_column: str, min_groups: int
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_groups`` groups. Items must come from a fixed code set.

    Returns ``item_a`` < ``item_b``, ``groups_both``, ``groups_a``, ``groups_b`` and ``groups_total``.

    Each group's items are collected into a set, bounded in size by the code set. A frequent pair must also occur
    outside the ``min_groups - 1`` widest groups, so those are never exploded into pairs: each item has a bitmask of
    the widest groups containing it, and the masks complete the counts of candidate pairs from the other groups.
    Any remaining wide group is split by item and rebalanced across tasks.
    """
    baskets_df, metrics = checkpoint_with_metrics(
        df.groupBy(group_column).agg(
            F.sort_array(F.collect_set(item_column)).alias("items")
        ),
        groups=F.count("*"),
    )
    num_masked = min(min_groups - 1, _MASK_BITS)
    widest_groups = (
        baskets_df.select(group_column, F.size("items").alias("width"))
        .orderBy(F.desc("width"), group_column)
        .head(num_masked + 1)
    )
    bit_exprs = (
        F.when(F.col(group_column) == row[group_column], 1 << position)
        for position, row in enumerate(widest_groups[:num_masked])
    )
    group_bit = F.coalesce(*bit_exprs, F.lit(0)).cast("bigint")

    memberships_df = baskets_df.select(
        group_bit.alias("bit"), F.explode("items").alias("item")
    )
    item_stats_df, _ = checkpoint_for_lookup(
        memberships_df.groupBy("item").agg(
            F.count("*").alias("groups"), F.bit_or("bit").alias("mask")
        )
    )
    pairs_df = _count_pairs(
        baskets_df.filter(group_bit == 0),
        any(row.width > _WIDE_GROUP_THRESHOLD for row in widest_groups[num_masked:]),
    )
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            item_stats_df.toDF(*(f"{name}_{side}" for name in item_stats_df.columns)),
            f"item_{side}",
            "inner",
        )
    pair_count = F.col("count") + F.bit_count(
        F.col("mask_a").bitwiseAND(F.col("mask_b"))
    )
    return pairs_df.select(
        "item_a",
        "item_b",
        pair_count.alias("groups_both"),
        "groups_a",
        "groups_b",
        F.lit(metrics["groups"]).cast("bigint").alias("groups_total"),
    ).filter(F.col("groups_both") >= min_groups)


def find_frequent_combinations(
    tags_df: DataFrame, events_df: DataFrame, group_column: str, min_share: float
) -> DataFrame:
    """Pair each group's distinct ``tag`` values with its ``event`` rows; keep pairs reaching ``min_share`` of the total.

    Returns ``tag``, ``event``, ``occurrences`` and ``total_occurrences``. A combination's count cannot exceed the
    weight of its tag or its event, and those weights come from products of per-group counts. Infrequent values are
    therefore pruned before pairing; at most ``1 / min_share`` of each kind remain, per group or overall.
    """
    is_tag = F.col("is_tag")
    values_df = union_by_name(
        [
            tags_df.select(
                group_column, F.lit(True).alias("is_tag"), F.col("tag").alias("value")
            ),
            events_df.select(
                group_column,
                F.lit(False).alias("is_tag"),
                F.col("event").alias("value"),
            ),
        ]
    )
    value_counts_df = checkpoint(
        values_df.groupBy(group_column, "is_tag", "value").agg(
            F.when(is_tag, 1).otherwise(F.count("*")).alias("rows")
        )
    )
    group_sizes_df = value_counts_df.groupBy(group_column).agg(
        F.count_if(is_tag).alias("tags"),
        F.sum(F.when(~is_tag, F.col("rows")).otherwise(0)).alias("events"),
    )
    pairs_per_row = F.when(is_tag, F.col("events")).otherwise(F.col("tags"))
    weights_df, metrics = checkpoint_with_metrics(
        lookup_join(value_counts_df, group_sizes_df, group_column, "inner")
        .groupBy("is_tag", "value")
        .agg(F.sum(F.col("rows") * pairs_per_row).alias("weight")),
        occurrences=F.sum(F.when(is_tag, F.col("weight"))),
    )
    total = metrics["occurrences"] or 0
    threshold = max(math.ceil(total * Fraction(str(min_share))), 1)

    frequent_values_df, _ = checkpoint_for_lookup(
        weights_df.filter(F.col("weight") >= threshold).select("is_tag", "value")
    )
    grouped_df = (
        value_counts_df.join(frequent_values_df, ["is_tag", "value"], "left_semi")
        .groupBy(group_column)
        .agg(
            F.collect_list(F.when(is_tag, F.col("value"))).alias("tags"),
            F.collect_list(
                F.when(~is_tag, F.struct(F.col("value").alias("event"), "rows"))
            ).alias("events"),
        )
    )
    return (
        grouped_df.select(F.explode("tags").alias("tag"), "events")
        .select("tag", F.inline("events"))
        .groupBy("tag", "event")
        .agg(F.sum("rows").alias("occurrences"))
        .filter(F.col("occurrences") >= threshold)
        .withColumn("total_occurrences", F.lit(total).cast("bigint"))
    )
