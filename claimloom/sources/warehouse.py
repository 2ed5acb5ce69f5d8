"""Warehouse layout: bronze, silver and gold layers, a run log and a data quality issue log."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.errors import MissingTableError
from claimloom.session import new_scratch_path
from claimloom.sources.files import Folder
from claimloom.sources.schemas import ISSUE_SCHEMA, RUN_LOG_SCHEMA
from claimloom.sources.tables import Table


class Layer(Mapping[str, DataFrame]):
    """The tables in a directory, keyed by name: versioned tables or plain ``<name>.parquet`` extracts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def table(self, name: str) -> Table:
        return Table(self.folder.child(name))

    def register_views(self, prefix: str = "") -> None:
        """Register each table's current snapshot as the Spark SQL temporary view ``<prefix><name>``."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)

    def __getitem__(self, name: str) -> DataFrame:
        if self.folder.has(f"{name}.parquet"):
            return self.spark.read.parquet(f"{self.path}/{name}.parquet")
        return self.table(name).read()

    def __contains__(self, name: object) -> bool:
        return self.folder.has(f"{name}.parquet") or self.table(str(name)).exists()

    def __iter__(self) -> Iterator[str]:
        names = (name.removesuffix(".parquet") for name in self.folder.names())
        return iter([name for name in names if name in self])

    def __len__(self) -> int:
        return sum(1 for _ in self)


# Job input: the path to a layer or a directory of extracts, or DataFrames keyed by table name.
Source = str | Mapping[str, DataFrame]


def open_tables(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    return source if isinstance(source, Mapping) else Layer(spark, source)


def require_table(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return the named table, or raise ``MissingTableError`` if it does not exist."""
    try:
        return tables[name]
    except KeyError:
        raise MissingTableError(f"Table not found: {name}") from None


class Journal:
    """An append-only event log, stored as JSON Lines in ``<run>/<topic>/`` directories.

    Appending does not launch a Spark job, so failures can be logged even when the cluster cannot run tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def _run_folder(self, run_id: str) -> Folder:
        """Return the run's directory, named by a hash because run ids may contain arbitrary characters."""
        return self.folder.child(hashlib.sha256(run_id.encode()).hexdigest()[:24])

    def append(
        self, run_id: str, topic: str, entries: Iterable[dict], label: str = "entries"
    ) -> None:
        json_lines = "".join(
            json.dumps(entry, default=datetime.isoformat) + "\n" for entry in entries
        )
        self._run_folder(run_id).child(topic).publish_text(
            f"{label}.{uuid.uuid4().hex}.json", [json_lines]
        )

    def has(self, run_id: str, label: str) -> bool:
        """Return whether a run has entries with this label under any topic."""
        return self._run_folder(run_id).has_match(f"*/{label}.*.json")

    def topics(self, run_id: str) -> list[str]:
        """List the topics that have entries for a run."""
        return self._run_folder(run_id).names()

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the entries for one run, or for all runs if ``run_id`` is None."""
        folder = self.folder if run_id is None else self._run_folder(run_id)
        folder.create()
        return self.spark.read.json(
            folder.path, schema=self.schema, mode="FAILFAST", recursiveFileLookup=True
        )


class Warehouse:
    """A medallion warehouse: raw data in bronze, cleaned data in silver and the star schema in gold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.layers = {
            name: Layer(spark, f"{self.root}/{name}")
            for name in ("bronze", "silver", "gold")
        }
        self.bronze, self.silver, self.gold = self.layers.values()
        self.run_log = Journal(spark, f"{self.root}/run_log", RUN_LOG_SCHEMA)
        self.issues = Journal(spark, f"{self.root}/dq_issues", ISSUE_SCHEMA)
        # Runs that attempted to ingest the same files, keyed by the files' fingerprint.
        self.landings = Journal(spark, f"{self.root}/landings", "run_id string")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at ``root``, or a new one in the shared directory if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def tables(self) -> dict[str, Table]:
        """Return every table ever written, including dropped tables, keyed by ``<layer>.<table>``."""
        return {
            f"{layer_name}.{name}": layer.table(name)
            for layer_name, layer in self.layers.items()
            for name in layer.folder.names()
        }

    def create(self, wipe: bool = False) -> None:
        """Create the three layers. If ``wipe`` is set, drop all their tables but keep the logs."""
        for layer in self.layers.values():
            layer.folder.create()
            if wipe:
                for name in layer:
                    layer.table(name).drop()
