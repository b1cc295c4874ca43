"""Helpers for running NumPy code on Arrow batches in Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_SIZE = 1 << 19

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def transform_column(
    column: Column,
    transform: Callable[[pa.Array], pa.Array],
    data_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``transform`` to a column in chunks. It must return one result per input value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(transform, iter_chunks(batch, chunk_size))

    _add_library_to_worker_path(SparkSession.active())
    return F.arrow_udf(apply, data_type)(column)


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of Arrow batches."""
    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each group. The caller must ensure that group sizes are bounded."""
    _add_library_to_worker_path(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: transform(group), schema)


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` text bytes or list elements, never splitting a value."""
    if pa.types.is_struct(values.type):
        yield values
        return
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    for start, end in pairwise([*run_starts(cumulative_sizes // size), len(values)]):
        yield values.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list."""
    return (
        pc.list_flatten(lists).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Let local workers import this library without installing it. Clusters use --py-files."""
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", str(Path(__file__).parents[2])
    )
