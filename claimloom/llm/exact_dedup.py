"""Exact deduplication in stages: compare lengths, then prefix hashes, then full content hashes.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. The first scan
computes each text's length and prefix hash. Only documents that match another on both are fully hashed in a
second scan. Duplicate groups are only ever aggregated, so large groups are safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.text import collapse_whitespace
from claimloom.operators.joins import lookup_join
from claimloom.operators.sieve import Sieve
from claimloom.session import checkpoint

PREFIX_CHARS = 256


def content_hash(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the text after collapsing whitespace."""
    return F.sha2(collapse_whitespace(text), 256)


def find_duplicate_candidates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the ``doc_id`` of each row that shares both its length and prefix hash with another row."""
    fingerprints = docs.select(
        "doc_id", collapse_whitespace("text").alias("text")
    ).select(
        "doc_id",
        F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"),
    )
    candidates = fingerprints
    for join_keys in (["length"], ["length", "prefix"]):
        candidates = checkpoint(candidates)
        duplicate_keys = (
            candidates.groupBy(*join_keys).count().filter("count > 1").drop("count")
        )
        candidates = lookup_join(candidates, duplicate_keys, join_keys, "left_semi")
    return candidates.select("doc_id")


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    **extra_columns: Callable[[Column], Column],
) -> DataFrame:
    """Return each row's ``doc_id``, the canonical ``keep_id`` of its duplicate group, ``group_size`` and ``kept``.

    ``extra_columns`` maps additional output column names to functions of the text column. ``prefix_chars`` affects
    how much is hashed, but not the result.

    The smallest id in each group is kept. Null and empty texts form one group. Identical rows each count toward
    ``group_size`` and get the same ``kept`` value. A null id is kept only if its group has no non-null id.
    """
    candidate_filter = Sieve(find_duplicate_candidates(docs, prefix_chars))
    text = F.col("row.text")
    hashed = checkpoint(
        candidate_filter.mark(docs.select("doc_id", "text")).select(
            F.struct(
                "row.doc_id",
                *(func(text).alias(name) for name, func in extra_columns.items()),
            ).alias("row"),
            F.when(F.col("caught"), F.unhex(content_hash(text))).alias("content"),
        )
    )
    candidates = hashed.filter("content IS NOT NULL")
    groups = candidates.groupBy("content").agg(
        F.min("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_docs = hashed.filter("content IS NULL").selectExpr(
        "*", "row.doc_id AS keep_id", "1L AS group_size"
    )
    is_kept = F.equal_null("row.doc_id", "keep_id").alias("kept")
    all_docs = lookup_join(candidates, groups, "content", "inner").unionByName(
        unique_docs
    )
    return all_docs.select(
        "row.doc_id",
        "keep_id",
        "group_size",
        is_kept,
        *(f"row.{name}" for name in extra_columns),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the smallest id (nulls last).

    Identical rows are reduced to one. Unique documents pass through without a shuffle.
    """
    candidates, unique_docs = Sieve(
        find_duplicate_candidates(docs, prefix_chars)
    ).split(docs)
    ranked = candidates.select(
        F.struct("*").alias("row"),
        content_hash("text").alias("content"),
        F.struct(
            F.isnull("doc_id"), "doc_id", F.xxhash64(F.struct("*").cast("string"))
        ).alias("rank"),
    )
    deduplicated = ranked.groupBy("content").agg(F.min_by("row", "rank").alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))
