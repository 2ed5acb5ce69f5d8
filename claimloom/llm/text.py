"""Column expressions for text. In Java regexes, ``\\s`` matches only ASCII whitespace: space and tab through CR."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the columns most operators need: ``doc_id`` as a long and ``text`` with nulls as empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
        *extra_columns,
    )


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with one space. The pattern skips runs that are already a single space."""
    return F.regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign each document a deterministic fold in ``[0, n_folds)`` for train/holdout splits."""
    return F.crc32(F.col(id_column).cast("string")) % n_folds


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
