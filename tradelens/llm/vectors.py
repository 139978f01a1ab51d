"""Vectors of finite numbers, as rows that Arrow functions turn into matrices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Vectors(NamedTuple):
    """rows has columns id and vector, and more; all count vectors have size components."""

    rows: DataFrame
    count: int
    size: int


def finite_vectors(df: DataFrame, key: str, vector: str, *more: str) -> Vectors:
    """The rows of df that have a key, a value in each column of more, and a vector of finite numbers.

    Columns are renamed to id and vector; those of more keep their names.  Of several rows with one key
    that with the smallest vector stays, so copies count once.  Shorter vectors get zeros at their end.
    """
    whole = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    there = [F.col(c).isNotNull() for c in (key, *more)]
    rows = df.where(F.forall(vector, whole) & (F.size(vector) > 0))
    for test in there:
        rows = rows.where(test)
    first = F.min(F.struct(F.col(vector).alias("vector"), *more)).alias("_first")
    rows = rows.groupBy(F.col(key).alias("id")).agg(first).select("id", "_first.*")
    n, size, least = rows.agg(F.count("*"), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if n and least < size:
        zeros = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(size) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", zeros))
    return Vectors(rows, n, size or 0)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix of doubles, one row each."""
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) \
        else pc.list_flatten(column).to_numpy()
    return flat.astype(np.float64).reshape(len(column), -1)
