"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy work at least one partition per core.

    A large input already arrives in many splits and is returned unchanged, so no
    shuffle is added at scale; a small input stored as a single row group would
    otherwise be processed by one task. Streams are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
