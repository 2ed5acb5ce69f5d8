"""SparkSession setup, checkpoint directory management and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Aggregating on near-unique keys keeps all of a task's rows in memory, at roughly 20x their compressed size.
SMALL_TASK_BYTES = 8 * 1024**2
SMALL_TASK_ROWS = 500_000

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Recommended defaults, applied unless the cluster overrides them. They do not affect results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when the partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hashed keys are hex strings, which Snappy cannot compress but Zstandard shrinks by half.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # State can buffer months of claim lines awaiting a header, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Active config overrides: (session, config key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "claimloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by ``settings``."""
    settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    configured_keys = {*settings, *dict(spark.sparkContext.getConf().getAll())}
    for name in SQL_DEFAULTS.keys() - configured_keys:
        spark.conf.set(name, SQL_DEFAULTS[name])
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting such as ``10m`` in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgt]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def get_small_task_settings(spark: SparkSession, rows: int) -> dict[str, int]:
    """Return settings that bound an aggregation's task size by scaling the task count with the row count ``rows``."""
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        name: min(get_conf_bytes(spark, name), SMALL_TASK_BYTES) for name in size_keys
    }
    return settings | {
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), -(-rows // SMALL_TASK_ROWS)
        )
    }


@contextmanager
def holding(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the first to enter sets it and the last out restores it."""
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get(
            (spark, name), (0, spark.conf.get(name, None))
        )
        if not ref_count:
            spark.conf.set(name, value)
        _conf_overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Limit task size within the context. Pass the row count as ``rows`` to add shuffle partitions as needed."""
    with ExitStack() as stack:
        for name, value in get_small_task_settings(spark, rows).items():
            stack.enter_context(holding(spark, name, value))
        yield


def get_parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return the session's Parquet compression options, defaulting to ``SQL_DEFAULTS`` even for external sessions."""
    codec_key = "spark.sql.parquet.compression.codec"
    level_key = "parquet.compression.codec.zstd.level"
    settings = {
        name: spark.conf.get(name, SQL_DEFAULTS[name])
        for name in (codec_key, level_key)
    }
    return {"compression": settings[codec_key], level_key: settings[level_key]}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder: on a cluster such a folder
    would be invisible to other machines and lost with its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute global aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], object]], at_once: int = 10
) -> None:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    If a job fails, pending jobs are skipped and the exception is raised once the running jobs finish.
    """
    failed = threading.Event()

    def run_job(job: Callable[[], object]) -> None:
        try:
            if not failed.is_set():
                job()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        ]
    for future in futures:
        future.result()
