from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge-case documents in several partitions, with extra columns that collide with internal column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS).coalesce(3))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture
def without_python(spark) -> Iterator[None]:
    """Fail the test if its physical plans include Python evaluation, a Cartesian product or a nested loop join."""

    def get_recent_plans() -> dict[int, str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList().takeRight(40)
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    previous_plans = get_recent_plans()
    yield
    new_plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    ]
    assert new_plans and not re.findall(
        r"EvalPython|InArrow|InPandas|PythonRDD|Cartesian|NestedLoop",
        "".join(new_plans),
    )
