"""Resumable pipeline runs, made up of logged steps that each write one table."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import run_concurrently
from claimloom.sources.tables import IdempotencyKey
from claimloom.sources.warehouse import Warehouse

SUCCESS, FAILED = "SUCCESS", "FAILED"
MAX_ERROR_LENGTH = 4000


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class RowCounts(NamedTuple):
    """Row counts for a step. A count is None if the step does not measure it."""

    rows_read: int | None
    rows_written: int
    rows_rejected: int | None = None


@dataclass(frozen=True)
class Step:
    """A unit of work. In a warehouse layer, the action must write ``target`` last, with the run's idempotency key."""

    layer: str
    source: str
    target: str
    action: Callable[[], RowCounts] | None = None
    batch: str | None = None


class Run:
    """One attempt at the run ``run_id`` in a warehouse.

    Every table records the runs that wrote it in the same commit as the data. Restarting a run with the same
    id therefore skips exactly the completed steps, even if the process crashed before logging them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        job_name: str = "claims_refresh",
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.run_id = run_id or str(uuid.uuid4())
        self.job_name = job_name
        self.started = utc_now()
        self.mark = IdempotencyKey(self.run_id)
        self.attempt = 1 + max(
            map(int, warehouse.run_log.topics(self.run_id)), default=0
        )

    @classmethod
    def at(cls, spark: SparkSession, warehouse_dir: str | None) -> Run:
        """Create a run in the warehouse at ``warehouse_dir``, or in a new warehouse in the shared directory."""
        return cls(Warehouse.at(spark, warehouse_dir))

    def for_batch(self, batch_id: int) -> Run:
        """Return a copy of this run for a micro-batch, with ``batch_id`` in its idempotency key."""
        run = copy.copy(self)
        run.started, run.mark = utc_now(), IdempotencyKey(self.run_id, batch_id)
        return run

    def has_finished(self, step: Step) -> bool:
        """Return whether an earlier attempt completed the step, using the run log if the step writes no table."""
        layer = self.warehouse.layers.get(step.layer)
        if layer is None:
            return self._has_logged(step)
        return layer.table(step.target).version().includes(self.mark)

    def perform(self, step: Step) -> bool:
        """Run and log a step. If an earlier attempt completed it, only add any missing log row and return False."""
        start_time = utc_now()
        if self.has_finished(step):
            if not self._has_logged(step):
                rows_written = (
                    self.warehouse.layers[step.layer]
                    .table(step.target)
                    .version()
                    .rows_written(self.mark)
                )
                self.record(
                    step, {step.batch: RowCounts(None, rows_written)}, start_time
                )
            return False
        with self.logging_failure(step):
            counts = step.action()
        self.record(step, {step.batch: counts}, start_time)
        return True

    def perform_together(self, steps: Iterable[Step]) -> None:
        """Run independent steps concurrently."""
        run_concurrently(self.spark, [partial(self.perform, step) for step in steps])

    @contextmanager
    def logging_failure(self, step: Step) -> Iterator[None]:
        """Log the step as FAILED if the block raises, then re-raise the exception."""
        start_time = utc_now()
        try:
            yield
        except Exception as error:
            self.record(
                step,
                {step.batch: RowCounts(None, 0)},
                start_time,
                f"{type(error).__name__}: {error}",
            )
            raise

    def record(
        self,
        step: Step,
        counts_by_batch: Mapping[str | None, RowCounts],
        start_time: datetime,
        error: str | None = None,
    ) -> None:
        """Append one log row for each batch that the step processed."""
        end_time = utc_now()
        status = FAILED if error else SUCCESS
        common_fields = {
            "run_id": self.run_id,
            "attempt": self.attempt,
            "job_name": self.job_name,
            "layer": step.layer,
            "source": step.source,
            "target": step.target,
            "status": status,
            "start_time": start_time,
            "end_time": end_time,
            "duration_seconds": (end_time - start_time).total_seconds(),
            "error_message": error and error[:MAX_ERROR_LENGTH],
        }
        entries = (
            {**common_fields, "batch": batch, **counts._asdict()}
            for batch, counts in counts_by_batch.items()
        )
        self.warehouse.run_log.append(
            self.run_id, str(self.attempt), entries, self._label(step, status)
        )

    def _label(self, step: Step, status: str) -> str:
        return f"{step.layer}.{step.target}.{self.mark.number}.{status}"

    def _has_logged(self, step: Step) -> bool:
        return self.warehouse.run_log.has(self.run_id, self._label(step, SUCCESS))

    def log(self) -> DataFrame:
        """Return the log rows for all attempts at this run."""
        return self.warehouse.run_log.read(self.run_id)
