"""Helpers for tasks that compare blocks of vectors as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A score below all others, as a whole or a floating-point number.
NOTHING = np.iinfo(np.int64).min


def own_columns(df: DataFrame) -> DataFrame:
    """``df`` with columns that Spark tells apart from those of any other table.

    When a table is grouped together with a part of itself, Spark can take the columns of one side
    for those of the other and drop what it then believes to be unused.
    """
    return df.select(*[F.col(name).alias(name) for name in df.columns])


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    values = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def largest(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Column and score of the largest, second largest and so on of each line of ``scores``.

    Of equal scores the first column wins. What was returned is overwritten by ``NOTHING``.
    """
    lines = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(axis=1)
        found = scores[lines, best]
        scores[lines, best] = NOTHING
        yield best, found
