"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
SYLLABLES = "ba be bi da de di ka ke ki la le li ma me mi na ne ni ra re ri sa se si ta te ti".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row word bit bits caught content rank length prefix size pattern ranges first last node buckets component
    n_shingles kept keep_id label score margin partition lane position number key shard slot count matches owner
    repository findings tree leaf ids n_words n_symbols base_failed rejected_by drawn_for at rule action blocked
    interval labels segments a.b
""".split()


def prose(seed: object, n_words: int) -> list[str]:
    """Generate seeded random words of one to four syllables."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(seed: object, n_words: int) -> str:
    return " ".join(prose(seed, n_words))


# Nulls in every column, empty, blank and very long texts, ties, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\v\f\r ", "b"),
    (4, "one", "a"),
    (5, "One", "a"),
    (6, "two  words", "b"),
    (7, "two\nwords", "c"),
    (8, "Émile ÉMILE é no break 😀😀 #*$ İ ß \x1c\x85  \x00 end", "é"),
    (9, make_text("repeated", 80), "a"),
    (9, make_text("repeated", 80), "a"),
    (10, make_text("one of two", 60), "b"),
    (10, make_text("two of two", 70), "c"),
    (None, make_text("repeated", 80), "c"),
    (None, make_text("no id", 55), "a"),
    (None, None, None),
    (-(2**63), make_text("long", 30_000), "a"),
    (2**63 - 1, "x" * 70_000, "b"),
    (11, "same line here\n" * 40, ""),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of id, text and, optionally, source."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def make_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def min_doc_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
