"""Vector columns: which rows can be used, and their entries as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them filled and finite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def common_width(vectors: DataFrame, vector_col: str = "x") -> tuple[int, int]:
    """The number of entries that most vectors have (the larger one of a tie), and how many have it."""
    sizes = vectors.groupBy(F.size(vector_col).alias("width")).agg(F.count("*").alias("n"))
    most = sizes.agg(F.max(F.struct("n", "width"))).first()[0]
    return (most["width"], most["n"]) if most else (0, 0)


def rows_of(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
