"""Common steps of vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, key: str, vector: str, zeros: bool = True) -> tuple[DataFrame, int]:
    """One row (``id``, ``vec``) for each key with a searchable vector, and the vectors' length.

    Left out are null keys, null vectors, vectors with null or non-finite components, those
    of another length than the most frequent one, and zero vectors unless ``zeros``. Of
    several vectors with one key the smallest counts, so repeated rows count once.
    """
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vec")).where(F.col("id").isNotNull() & F.col("vec").isNotNull() & finite)
    if not zeros:
        rows = rows.where(F.exists("vec", lambda x: x != 0))
    lengths = rows.where(F.size("vec") > 0).groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    return rows.where(F.size("vec") == length).groupBy("id").agg(F.min("vec").alias("vec")), length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def best_matches(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
