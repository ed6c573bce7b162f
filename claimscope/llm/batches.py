"""Helpers for running NumPy code on batches of texts in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

Model = TypeVar("Model", bound=tuple)

# Bytes of text a task processes at a time. Intermediate arrays need tens of bytes per input byte.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    The setting is session-wide, so call this from jobs rather than operators.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a named tuple of arrays and return a getter for use in tasks."""
    model_cls = type(model)
    fields = spark.sparkContext.broadcast(tuple(model))
    return lambda: model_cls(*fields.value)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment in double precision. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], dtype=np.float64
        )
    return sums


def runs(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive segments into slices of about ``target_size`` elements without splitting a segment."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(offsets) - 1])
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a byte array in an Arrow binary array without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's offset into the flattened values. Nulls are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=is_null)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """View each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with a bijective (collision-free) mixing function."""
    hashes = values.view(np.uint64) * GOLDEN_RATIO_64
    return (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of texts into slices of about ``SLICE_BYTES``."""
    return (texts[row_slice] for row_slice in runs(text_bytes(texts)[1], SLICE_BYTES))


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of a batch of texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in iter_slices(texts)])

    return arrow_udf(process_batch, return_type)


def count_values(
    texts_df: DataFrame, extract_values: Callable[[pa.Array], pa.Array], value_type: str
) -> DataFrame:
    """Count the values ``extract_values`` finds in a text column, returning ``value`` and ``count`` columns."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        return (
            extract_values(text_slice).value_counts().flatten()
            for text_slice in iter_slices(batch.column(0))
        )

    return sum_counts(texts_df, count_batch, value_type)


def sum_counts(
    df: DataFrame,
    count_batch: Callable[[pa.RecordBatch], Iterable[list]],
    value_type: str,
) -> DataFrame:
    """Aggregate the per-batch value and count arrays from ``count_batch`` into ``value`` and ``count`` columns.

    Counts are pre-aggregated map-side, so even the most frequent value is shuffled only about once per task.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.Table] = []
        for columns in chain.from_iterable(map(count_batch, batches)):
            buffered.append(pa.table(columns, ["value", "count"]))
            if sum(table.nbytes for table in buffered) > 32 * SLICE_BYTES:
                yield from _merge_counts(buffered)
                buffered = []
        yield from _merge_counts(buffered)

    partial_counts = df.mapInArrow(count_partition, f"value {value_type}, count long")
    return partial_counts.groupBy("value").agg(F.sum("count").alias("count"))


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    sums = (
        pa.concat_tables(counts)
        .group_by("value", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        sums.select(["value", "count_sum"])
        .rename_columns(["value", "count"])
        .to_batches(100_000)
    )
