"""Helpers for working with embeddings as Spark columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteladder.llm.batches import flatten_lists


def valid_vector_or_null(embedding_col: str) -> Column:
    """Cast to ``array<double>``; return null if all zero or any component is null or non-finite."""
    vector = F.col(embedding_col).cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.when(
        is_finite & F.exists(vector, lambda component: component != 0), vector
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns as a struct of two xxHash64 values."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
