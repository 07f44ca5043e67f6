"""Helpers to validate embedding columns and convert them to NumPy matrices inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common.arrays import flatten_lists, list_bounds, ranges


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null with only finite components. The result is never null."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def deduplicate_by_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` per non-null ``vec_id``, keeping the max row by ``columns``."""
    return (
        vectors.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select("id", "row.*")
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to ``dim`` (by default, the longest vector's length)."""
    values = flatten_lists(vectors)
    lengths = np.diff(list_bounds(vectors))
    dim = lengths.max(initial=0) if dim is None else dim
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Directions(NamedTuple):
    """L2-normalised non-zero vectors of varying dimension, stored without padding to the longest.

    Attributes:
        heads: the leading components, as a fixed-width matrix.
        tails: the remaining components of longer vectors, keyed by row index.
    """

    heads: np.ndarray
    tails: dict[int, np.ndarray]

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray, dim: int) -> "Directions":
        """Normalise a column of vectors and split each after ``dim`` components."""
        values = flatten_lists(vectors)
        offsets = list_bounds(vectors)
        lengths = np.diff(offsets)
        heads = np.zeros((len(lengths), dim))
        tails = {}
        within_dim = lengths <= dim
        value_mask = np.arange(dim) < (lengths * within_dim)[:, None]
        heads[value_mask] = values[
            ranges(offsets[:-1][within_dim], lengths[within_dim])
        ]
        heads[within_dim] = unit_rows(heads[within_dim])
        for row in np.flatnonzero(~within_dim).tolist():
            [unit_vector] = unit_rows(values[None, offsets[row] : offsets[row + 1]])
            heads[row], tails[row] = np.split(unit_vector, [dim])
        return cls(heads, tails)

    def take(self, indices: np.ndarray) -> "Directions":
        """Return the rows at the given indices."""
        tails = {
            i: self.tails[row]
            for i, row in enumerate(indices.tolist())
            if row in self.tails
        }
        return Directions(self.heads[indices], tails)

    def cosines(self, other: "Directions") -> np.ndarray:
        """Return pairwise cosine similarities, including tails, with one row per own vector."""
        cosines = self.heads @ other.heads.T
        for row, tail in self.tails.items():
            for column, other_tail in other.tails.items():
                cosines[row, column] += (
                    tail[: len(other_tail)] @ other_tail[: len(tail)]
                )
        return cosines
