"""Linear algebra on array columns: Spark distributes the rows and NumPy processes each batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, posexplode

from wordtide.runtime import register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

_CELLS_PER_ROW = 32
_CELLS_PER_SUMMARY = 2_000_000
_PARTITIONS_PER_TASK = 256
_NUMBERS_PER_TASK = 1 << 28


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """View an Arrow array of equal-length lists as a matrix with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, where=norms > 0, out=np.zeros_like(matrix))


def sum_matrices(
    vectors: DataFrame,
    summarize: Callable[[np.ndarray], np.ndarray],
    as_matrix: Callable[[pa.ListArray], np.ndarray] = to_matrix,
    numbers: int = 0,
) -> DataFrame:
    """Sum ``summarize(matrix)`` over all batches of a DataFrame with a single array column.

    Returns ``(cell, value)``, where ``cell`` is the row-major index. The input is coalesced into a
    few tasks that each emit one partial sum, so the shuffle is much smaller than the input.
    ``numbers`` is the approximate total element count of the column. If given, the number of tasks
    scales with it, which keeps a failed task cheap to retry.
    """
    return (
        _sum_matrix_blocks(vectors, summarize, as_matrix, numbers)
        .select("start", posexplode("values").alias("place", "value"))
        .select((col("start") + col("place")).alias("cell"), "value")
        .dropna()
    )


def collect_sum(
    vectors: DataFrame,
    summarize: Callable[[np.ndarray], np.ndarray],
    as_matrix: Callable[[pa.ListArray], np.ndarray] = to_matrix,
    numbers: int = 0,
) -> np.ndarray:
    """Collect the :func:`sum_matrices` result in blocks, as a flat array (empty if no rows)."""
    blocks = (
        _sum_matrix_blocks(vectors, summarize, as_matrix, numbers)
        .toArrow()
        .sort_by("start")
    )
    return blocks["values"].combine_chunks().flatten().drop_null().to_numpy()


def _sum_matrix_blocks(
    vectors: DataFrame,
    summarize: Callable[[np.ndarray], np.ndarray],
    as_matrix: Callable[[pa.ListArray], np.ndarray],
    numbers: int,
) -> DataFrame:
    spark = vectors.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark) // _PARTITIONS_PER_TASK,
        numbers // _NUMBERS_PER_TASK,
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch.column(0)) for batch in batches if len(batch))
        partial_sum = sum(map(summarize, _coalesce_matrices(matrices)))
        if isinstance(partial_sum, np.ndarray):
            starts = np.arange(0, partial_sum.size, _CELLS_PER_ROW, dtype=np.int32)
            blocks = pa.ListArray.from_arrays(
                [*starts, partial_sum.size], partial_sum.ravel().astype(float)
            )
            yield pa.record_batch([starts, blocks], names=["start", "values"])

    element_sums = [F.sum(get("values", i)) for i in range(_CELLS_PER_ROW)]
    return (
        vectors.coalesce(num_tasks)
        .mapInArrow(sum_partition, "start int, values array<double>")
        .groupBy("start")
        .agg(array(*element_sums).alias("values"))
    )


def _coalesce_matrices(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small batches to avoid computing a large summary for every few rows."""
    buffer = []
    for batch in matrices:
        buffer.append(batch)
        if sum(matrix.size for matrix in buffer) >= _CELLS_PER_SUMMARY:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
