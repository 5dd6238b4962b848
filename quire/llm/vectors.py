"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_direction() -> Column:
    """Whether a row has an id and an embedding that points somewhere; never null.

    Null and empty vectors don't, nor do those with null, NaN or infinite
    components and those that are all zero.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (array<double>) of the vectors that have a direction."""
    return vectors.where(has_direction()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of vectors of one length as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1)


def rows_of(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def from_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A binary column of equally long rows as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
