"""Tests for stored tables and delimited files. The edge-case strings are synthetic, designed to expose parsing bugs."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimloom.errors import InputError, MissingTableError
from claimloom.sources.tables import IdempotencyKey, Table
from tests.comparison import SPARK_ERRORS, rows_of
from tests.samples import make_failing_df, make_df_from_tuples

QUOTED_VALUES = ['a, "b"', '"', '\\"', "two\nlines", "dos\r\nline", "lone\rreturn"]
EDGE_CASE_VALUES = [
    *QUOTED_VALUES,
    " padded ",
    "007",
    "back\\",
    "#é 甲",
    "nan",
    "null",
    " ",
    None,
]


@pytest.fixture
def table(warehouse):
    return warehouse.bronze.table("things")


def test_append_merges_schema_and_overwrite_replaces_it(spark, table):
    assert (
        table.write(
            make_df_from_tuples(spark, [("1", "")], "a string, b string"), "append"
        )
        == 1
    )
    assert (
        table.write(
            make_df_from_tuples(spark, [("new", "2")] * 2, "c string, a string"),
            "append",
        )
        == 2
    )
    assert rows_of(table.read()) == [
        ("1", "", None),
        ("2", None, "new"),
        ("2", None, "new"),
    ]
    table.write(make_df_from_tuples(spark, [(3,)], "z int"))
    assert (table.read().columns, rows_of(table.read())) == (["z"], [(3,)])


def test_invalid_writes_are_rejected(spark, table):
    df = make_df_from_tuples(spark, [(1, 2)], "a int, b int")
    table.write(df)
    with pytest.raises(InputError):
        table.write(df.withColumn("a", F.lit("text")), "append")
    with pytest.raises(InputError):
        table.write(df, "append", ["a"])
    with pytest.raises(ValueError):
        table.write(df, "merge")


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(SPARK_ERRORS):
        table.write(make_failing_df(spark.range(9)))
    with pytest.raises(MissingTableError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        table.write(make_failing_df(spark.range(9)))
    assert rows_of(table.read()) == [(0,), (1,)]


def test_table_can_be_overwritten_from_itself(spark, table):
    table.write(spark.range(1))
    original_df = table.read()
    for expected_version in range(2, 7):
        table.write(table.read().selectExpr("id + 1 AS id"))
        assert table.version().number == expected_version
    assert (
        rows_of(original_df),
        rows_of(table.read()),
        len(table.unused_folders()),
    ) == ([(0,)], [(5,)], 5)


def test_write_with_idempotency_key_is_applied_once(spark, table):
    for key in (
        IdempotencyKey("stream", 0),
        IdempotencyKey("stream", 1),
        IdempotencyKey("stream", 1),
        IdempotencyKey("stream", 0),
        IdempotencyKey("other"),
    ):
        assert table.write(spark.range(2), "append", mark=key) == 2
    assert table.compact() == 6
    table.write(spark.range(2), "append", mark=IdempotencyKey("other"))
    assert (table.read().count(), len(table.read().inputFiles())) == (6, 1)


def test_overwrite_clears_earlier_idempotency_keys(spark, table):
    for writer, mode, start in [
        ("a", "append", 0),
        ("c", "overwrite", 10),
        ("a", "append", 0),
        ("a", "append", 0),
    ]:
        assert (
            table.write(
                spark.range(start, start + 2), mode, mark=IdempotencyKey(writer)
            )
            == 2
        )
    assert rows_of(table.read()) == [(0,), (1,), (10,), (11,)]


def test_direct_parquet_read_returns_current_rows_or_fails(spark, table):
    for mode in ("overwrite", "overwrite", "append"):
        table.write(spark.range(2), mode)
    assert rows_of(spark.read.parquet(table.location())) == [(0,), (0,), (1,), (1,)]
    with pytest.raises(SPARK_ERRORS):
        spark.read.parquet(table.path)


def test_concurrent_write_from_stale_version_fails(spark, table, monkeypatch):
    stale_table = Table(table.folder)
    stale_version = table.version()
    monkeypatch.setattr(stale_table, "version", lambda: stale_version)
    table.write(spark.range(1), "append")
    with pytest.raises(FileExistsError):
        stale_table.write(spark.range(5), "append")
    assert table.read().count() == 1


def test_partitions_can_be_replaced_individually(spark, table):
    def replace_partitions(rows, partitions):
        table.write(
            make_df_from_tuples(spark, rows, "part bigint, v string"),
            "append",
            ["part"],
            replacing=partitions,
        )

    replace_partitions([(-1, "a"), (1, "b"), (11, "c")], [1])
    replace_partitions([(1, "B")], [1])
    replace_partitions([], [-1])
    assert rows_of(table.read()) == [(1, "B"), (11, "c")]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=-1",
        "part=1",
    ]


def test_wipe_drops_tables_without_deleting_files(spark, warehouse, table):
    table.write(spark.range(1))
    files = set(Path(warehouse.root).rglob("*"))
    warehouse.create()
    assert list(warehouse.bronze) == ["things"]
    warehouse.create(wipe=True)
    assert list(warehouse.bronze) == [] and files <= set(
        Path(warehouse.root).rglob("*")
    )


def write_part_files(output_dir, *parts):
    output_dir.mkdir()
    for index, content in enumerate(parts):
        (output_dir / f"part {index}.csv").write_bytes(content.encode())
    return str(output_dir)
