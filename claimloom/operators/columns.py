"""Operations on column names and schemas; none of them shuffles data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.errors import InputError, MissingColumnsError


def clean_name(heading: str) -> str:
    """Normalize a heading to a column name by lower-casing it and joining its alphanumeric runs with underscores."""
    return "_".join(re.findall("[a-z0-9]+", heading.lower()))


def with_clean_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize every column name, then apply ``renames`` to the normalized names."""
    names = [(renames or {}).get(name, name) for name in map(clean_name, df.columns)]
    if "" in names or len(set(names)) < len(names):
        raise InputError(f"Headings {df.columns} do not give distinct column names")
    return df.toDF(*names)


def with_upper_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str.upper, df.columns))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the given order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> DataFrame:
    """Return ``df`` if it has all the given columns; otherwise raise ``MissingColumnsError``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{table_name} lacks the columns {missing}")
    return df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
