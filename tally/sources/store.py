"""Job outputs stored as Parquet folders and read back.

Reading the written folder back gives the caller exactly what was stored and cuts
the lineage of long jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tally.session import job_folder


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a new folder for this run under the checkpoint folder."""
    return out_dir if out_dir else job_folder(spark, job)


def save(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``folder/name`` and return the stored table."""
    path = os.path.join(folder, name)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
