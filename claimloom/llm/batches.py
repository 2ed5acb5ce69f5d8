"""Helpers for running NumPy and Arrow code in Spark tasks, slicing text batches to bound worker memory."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from claimloom.session import new_scratch_path
from claimloom.sources.files import Folder

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20

# Arrow batches are up to 64 MB by default, and several off-heap copies are held during transfer to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Batches = Iterable[pa.RecordBatch]

_distribution_lock = threading.Lock()
_contexts_with_library = weakref.WeakSet()


def _distribute_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors via the shared scratch folder, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    with _distribution_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributes.
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        zip_name = f"{package_dir.name}-tasks.zip"
        folder.publish(zip_name, [zip_buffer.getvalue()])
        spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
        _contexts_with_library.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the library, and limit the Arrow batch size unless the session already configures it."""
    _distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run a library function with ``mapInArrow``. Workers are reused, so each task releases unused Arrow memory."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run a library function on each group with ``applyInArrow``. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batch slices with about ``SLICE_BYTES`` of text. The ``text`` column must be non-null."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice has at most ``max_bytes`` of ``text``, excluding its first row."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // max_bytes
            )
            split_indices = np.flatnonzero(np.diff(slice_ids)) + 1
            for start, end in pairwise([0, *split_indices, batch.num_rows]):
                yield batch.slice(start, end - start)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the words, so each distinct word can be processed once."""
    splits = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(splits.values), 0)
    encoded = pc.dictionary_encode(splits.values.filter(is_word))
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        splits.offsets.to_numpy()
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment as a float, returning 0 for empty segments."""
    return np.bincount(
        offsets_to_segment_ids(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
