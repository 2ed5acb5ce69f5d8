"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample tables for each scale factor."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimloom.session import build_session
from claimloom.sources.warehouse import Warehouse
from tests import samples

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    # The recovery test may drop a stage's input more times than Spark's default retry limit allows.
    "spark.stage.maxConsecutiveAttempts": "50",
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folders = {"spark.checkpoint.dir": "shared", "spark.sql.warehouse.dir": "catalog"}
    settings = TEST_SETTINGS | {
        setting: str(tmp_path_factory.mktemp(name)) for setting, name in folders.items()
    }
    session = build_session("claimloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with nulls, padding, ties, duplicates and hot keys."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables large enough to trigger salting of their hot keys."""
    return samples.write_tables(
        tmp_path_factory.mktemp("skewed"), samples.make_edge_case_tables(claims=4000)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An empty version of every table."""
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in samples.COLUMNS}
    )


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
