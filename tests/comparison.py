"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from claimloom.definitions import get_sql_definition

# A failed Spark job raises one of these, depending on whether PySpark recognizes the cause.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with one view per ``<table>.parquet`` file or folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_rows(rows: list[tuple], inexact: list[bool]) -> list[tuple]:
    """Sort rows canonically, comparing floating-point columns last so the order is robust to rounding."""

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(inexact, row), key=lambda cell: cell[0])
        return [(value is not None, value) for _, value in cells]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object, inexact: bool) -> bool:
    if inexact and got is not None and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_same_rows(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the output of ``sql``, ignoring row order and floating-point rounding."""
    reference = connection.sql(sql)
    assert result.column_names == reference.columns
    inexact = [pa.types.is_floating(dtype) for dtype in result.schema.types]
    actual = _sort_rows(
        list(zip(*(column.to_pylist() for column in result.columns))), inexact
    )
    expected = _sort_rows(reference.fetchall(), inexact)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row, inexact)
        ), f"{actual_row} instead of {expected_row}"


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]
    return _sort_rows(rows, [False] * len(columns or result.columns))


def assert_matches_reference_sql(
    spark: SparkSession, query: Callable[..., DataFrame], folder: str | Path
) -> None:
    """Assert that the query and its reference SQL return the same rows over the same tables."""
    assert_same_rows(
        query(spark, str(folder)).toArrow(), connect(folder), get_sql_definition(query)
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by the jobs that ``action`` triggers."""
    context, shuffle_records = spark._jsc.sc(), 0
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A skipped stage may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            shuffle_records += (
                context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
    return shuffle_records


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle map output, as if every executor had been replaced."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[..., None], max_workers: int = 6
) -> Iterator[dict]:
    """Run ``check`` concurrently with the parameters of every selected test that uses the calling fixture.

    Planning dominates query time on small tables, so this makes the suite several times faster. Yields the
    futures keyed by test id.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
        pool.shutdown(cancel_futures=True)
