"""Check that every job and report with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import claimloom
from claimloom import catalog
from tests.comparison import assert_matches_reference_sql, submit_checks

PACKAGES = [
    Path(claimloom.__file__).with_name(name) for name in ("plans", "quality", "reports")
]
SQL_NAMES = {path.stem for package in PACKAGES for path in package.glob("sql/*.sql")}
MODULES = [
    importlib.import_module(module.name)
    for package in PACKAGES
    for module in pkgutil.iter_modules([str(package)], f"claimloom.{package.name}.")
]
QUERIES_WITH_SQL = {
    name: getattr(module, name)
    for name in sorted(SQL_NAMES)
    for module in MODULES
    if hasattr(module, name)
}
CASES = [
    *(
        (dataset, name)
        for dataset in ("awkward", "sample")
        for name in QUERIES_WITH_SQL
    ),
    *(("empty", name) for name in catalog.reports() if name in QUERIES_WITH_SQL),
]


@pytest.fixture(scope="module")
def library_comparisons(request, spark, sample_root, awkward_dir, empty_dir):
    dataset_dirs = {
        "sample": sample_root / "sf0.001",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(tables: str, name: str) -> None:
        assert_matches_reference_sql(
            spark, QUERIES_WITH_SQL[name], dataset_dirs[tables]
        )

    yield from submit_checks(request, compare)


def test_every_sql_file_has_matching_function():
    assert set(QUERIES_WITH_SQL) == SQL_NAMES


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_result_matches_reference_sql(request, library_comparisons, tables, name):
    library_comparisons[request.node.nodeid].result()
