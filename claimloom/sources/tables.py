"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes a table before writing the new data, so a job that fails midway
leaves nothing to read. Here each write is a standard Parquet write to a new directory, committed
afterwards by a small version file that lists the table's current directories::

    <table>/_writes/write_id=<id>/...parquet
    <table>/_versions/0000000007.json

Files are never deleted. Readers skip directories with a leading underscore, so reading the table root
directly finds no data rather than all versions at once. Concurrency is optimistic: if two writers start
from the same version, the second to commit fails.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.errors import InputError, MissingTableError
from claimloom.session import holding, get_parquet_options
from claimloom.sources.files import Folder

WRITE_MODES = ("append", "overwrite")

_WRITE_ID = "write_id"

# One open writer per partition lets a task skip sorting. Above this limit, Spark sorts the remaining rows.
_MAX_FILE_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", 32)


class IdempotencyKey(NamedTuple):
    """Identifies a write by run or stream and batch number, so that retries do not duplicate it."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. ``marks`` holds each writer's last committed batch number and row count."""

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, list[int]] = field(default_factory=dict)

    def includes(self, mark: IdempotencyKey) -> bool:
        return mark.writer in self.marks and self.marks[mark.writer][0] >= mark.number

    def rows_written(self, mark: IdempotencyKey) -> int:
        return self.marks[mark.writer][1]


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


class Table:
    """A versioned Parquet table stored in a directory."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.path = folder.path
        self._writes = folder.child("_writes")

    def version(self) -> TableVersion:
        """Return the current version. Numbers are contiguous, so binary search keeps this fast for long histories."""

        def is_missing(number: int) -> bool:
            return not self.folder.has(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            TableVersion(**json.loads(self.folder.read_text(_version_file(number))))
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        return self.version().schema is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.version()
        if version.schema is None:
            raise MissingTableError(f"Table not found: {self.path}")
        schema = StructType.fromJson(version.schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self._writes.path
        )
        df = reader.parquet(
            *(f"{self._writes.path}/{name}" for name in version.folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        mark: IdempotencyKey | None = None,
        replacing: Collection[int] = (),
    ) -> int:
        """Write ``df`` and return its row count, computed in the same pass.

        ``overwrite`` replaces the data, schema and idempotency keys, so overwritten writes can be replayed. ``append``
        matches columns by name, adds new ones to the schema and drops existing partitions whose top-level value is
        in ``replacing``. The write is skipped if its idempotency key ``mark`` is already committed.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"Write mode must be one of {WRITE_MODES}, not {mode!r}")
        current = self.version()
        if mark and current.includes(mark):
            return current.rows_written(mark)

        if mode == "overwrite" or current.schema is None:
            return self._add(
                TableVersion(current.number, partition_by=list(partition_by)), df, mark
            )
        if list(partition_by) not in ([], current.partition_by):
            raise InputError(
                f"{self.path} is partitioned by {current.partition_by}, not {list(partition_by)}"
            )
        retained_dirs = (
            list(self._folders_without(current, replacing))
            if replacing
            else current.folders
        )
        return self._add(replace(current, folders=retained_dirs), df, mark)

    def rewrite(self, df: DataFrame, mark: IdempotencyKey | None = None) -> int:
        """Replace the data with ``df``, preserving idempotency keys so retries of earlier writes are still skipped."""
        return self._add(replace(self.version(), folders=[]), df, mark)

    def compact(self) -> int:
        """Compact the small files left by streaming writes into fewer, larger files without changing the data."""
        return self.rewrite(self.read().hint("rebalance", *self.version().partition_by))

    def location(self) -> str:
        """Return a plain Parquet directory containing exactly the current rows, compacting first if needed."""
        first_dir, *other_dirs = self.version().folders
        if not other_dirs and "/" not in first_dir:
            return f"{self._writes.path}/{first_dir}"
        self.compact()
        return self.location()

    def drop(self) -> None:
        """Mark the table as dropped without deleting its files."""
        self._publish(TableVersion(self.version().number + 1))

    def unused_folders(self) -> list[str]:
        """List directories from superseded or failed writes. They are safe to delete while no job is running."""
        referenced = set(self.version().folders)
        partially_referenced = {name.split("/")[0] for name in referenced} - referenced
        write_dirs = [
            name for name in self._writes.names() if name not in partially_referenced
        ]
        partition_dirs = [
            name
            for write_dir in sorted(partially_referenced)
            for name in self._partitions(write_dir)
        ]
        return [
            f"{self._writes.path}/{name}"
            for name in write_dirs + partition_dirs
            if name not in referenced
        ]

    def _add(
        self, base: TableVersion, df: DataFrame, mark: IdempotencyKey | None
    ) -> int:
        """Write ``df`` to a new directory and commit a version that adds it to the directories in ``base``."""
        schema = (
            _merge_schemas(StructType.fromJson(base.schema), df.schema)
            if base.schema
            else df.schema
        )
        name = f"{_WRITE_ID}=w{uuid.uuid4().hex}"
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.options(
            **get_parquet_options(df.sparkSession)
        )
        with (
            holding(df.sparkSession, *_MAX_FILE_WRITERS_SETTING)
            if base.partition_by
            else nullcontext()
        ):
            writer.parquet(
                f"{self._writes.path}/{name}", partitionBy=base.partition_by or None
            )
        row_count = observation.get["rows"]
        marks = (
            {**base.marks, mark.writer: [mark.number, row_count]}
            if mark
            else base.marks
        )
        self._publish(
            TableVersion(
                base.number + 1,
                schema.jsonValue(),
                base.partition_by,
                [*base.folders, name],
                marks,
            )
        )
        return row_count

    def _partitions(self, name: str) -> list[str]:
        """List a write's top-level partition directories, or just ``name`` if it is already a partition."""
        return (
            [name]
            if "/" in name
            else [
                f"{name}/{part}"
                for part in self._writes.child(name).names()
                if "=" in part
            ]
        )

    def _folders_without(
        self, version: TableVersion, partition_values: Collection[int]
    ) -> Iterator[str]:
        """Yield the table's directories minus the given partitions. Affected writes yield their remaining ones."""
        excluded_suffixes = tuple(
            f"/{version.partition_by[0]}={value}" for value in partition_values
        )
        for name in version.folders:
            partition_dirs = self._partitions(name)
            retained_dirs = [
                part for part in partition_dirs if not part.endswith(excluded_suffixes)
            ]
            yield from [name] if retained_dirs == partition_dirs else retained_dirs

    def _publish(self, version: TableVersion) -> None:
        self.folder.publish_text(
            _version_file(version.number), [json.dumps(asdict(version))]
        )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``InputError`` if a column's type changes."""
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        dtype = column.dataType.simpleString()
        if existing_types.get(column.name.lower(), dtype) != dtype:
            raise InputError(
                f"Column {column.name} is stored as {existing_types[column.name.lower()]}, not {dtype}"
            )
    return StructType(
        existing.fields
        + [column for column in incoming if column.name.lower() not in existing_types]
    )
