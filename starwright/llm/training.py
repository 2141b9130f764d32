"""Shared training utilities for the text classifiers: bounded sampling, sparse matrices and an optimiser."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import sizes_to_offsets, offsets_to_parent_indices
from starwright.llm.workers import to_list_array

SPARSE_FIELDS = "columns array<int>, values array<float>"


def sample_labelled_rows(
    inputs: DataFrame, labels: DataFrame, key: str, label: str, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``inputs`` by ``id``, adding ``label`` and a pseudorandom ``draw``.

    Ids are sampled by hash before any text is read, so the sample is independent of partitioning and the corpus
    is not shuffled. Null ids and labels are dropped. Rows are deduplicated by id, keeping the highest label.
    """
    labels = labels.select(F.col(key).alias("id"), F.col(label).alias("label")).dropna()
    labels = (
        labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(inputs, "id", "semi")
    )
    sampled_labels = (
        labels.withColumn("draw", F.xxhash64("id"))
        .orderBy("draw", "id")
        .limit(max_examples)
    )
    examples = inputs.join(F.broadcast(sampled_labels), "id")
    return (
        examples.groupBy("id")
        .agg(F.min(F.struct("*")).alias("example"))
        .select("example.*")
    )


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def summing(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple
    ) -> "SparseMatrix":
        """Build a matrix from unsorted entries, summing the values of duplicate coordinates."""
        flat_indices, inverse = np.unique(
            rows * shape[1] + columns, return_inverse=True
        )
        return cls(
            *np.divmod(flat_indices, max(shape[1], 1)),
            np.bincount(inverse, values, len(flat_indices)),
            shape
        )

    @classmethod
    def from_lists(cls, table: pa.Table, n_columns: int) -> "SparseMatrix":
        """Build a matrix from Arrow list columns. Inverse of ``as_lists``."""
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        rows = offsets_to_parent_indices(columns.offsets.to_numpy())
        return cls(
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
            (len(table), n_columns),
        )

    def as_lists(self) -> dict[str, pa.Array]:
        """Return the rows as Arrow list arrays matching the ``SPARSE_FIELDS`` schema."""
        offsets = sizes_to_offsets(np.bincount(self.rows, minlength=self.shape[0]))
        return {
            "columns": to_list_array(offsets, self.columns.astype(np.int32)),
            "values": to_list_array(offsets, self.values.astype(np.float32)),
        }

    def with_values(self, values: np.ndarray) -> "SparseMatrix":
        """Return a matrix with the same sparsity pattern and the given values."""
        return SparseMatrix(self.rows, self.columns, values, self.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) for one array. The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, parameters: np.ndarray, rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._taken = 0

    def step(self, gradient: np.ndarray, l1: float = 0.0) -> None:
        """Update the parameters in place. An ``l1`` penalty applies soft thresholding, which zeroes small values."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - 0.99**self._taken)) + 1e-8
        )
        self._parameters -= step_size * self._mean / (1 - 0.9**self._taken)
        if l1:
            self._parameters -= np.clip(
                self._parameters, -l1 * step_size, l1 * step_size
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
