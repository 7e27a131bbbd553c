"""Catalog tables: create, scan, append and replace.

Parquet catalog tables refuse UPDATE, DELETE and MERGE, and a table cannot be
overwritten while it is being read. A table is therefore a view over its current
version. A replacement is written as a new version, and one statement lets the view show
it. Readers always find the old rows or the new ones. Earlier versions stay until
someone drops them, so queries that began before go on undisturbed.

History tables are partitioned by month instead, and a job replaces the months it computed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NEWS_TABLE_DDL = {
    "users": "user_id BIGINT, username STRING, password_hash STRING, admin BOOLEAN, deleted BOOLEAN",
    "saved_words": "word_id BIGINT, user_id BIGINT, word STRING, hit_count BIGINT",
}


_VERSION = "tally.version"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _show(spark: SparkSession, name: str, version: str) -> None:
    """Let the view ``name`` show the rows of ``version``."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} TBLPROPERTIES ('{_VERSION}' = '{version}') AS SELECT * FROM {_quote(version)}")


def current_version(spark: SparkSession, name: str) -> str:
    """The table that holds the rows of ``name``: its current version, or itself if it is a plain table."""
    return {row[0]: row[1] for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}.get(_VERSION, name)


def create_tables(spark: SparkSession, database: str, location: str | None = None,
                  tables: dict[str, str] | None = None) -> None:
    """Create the database and its typed, empty tables unless they exist. Safe to repeat."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    for table, columns in (tables or NEWS_TABLE_DDL).items():
        name = f"{database}.{table}"
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name + '__v0')} ({columns}) USING parquet")
            _show(spark, name, f"{name}__v0")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Lazily read a catalog table."""
    return spark.table(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to an existing catalog table, matching columns by name."""
    spark = df.sparkSession
    df.select(*spark.table(name).columns).write.insertInto(current_version(spark, name))


def replace_table(df: DataFrame, name: str) -> str:
    """Replace the rows of table ``name`` with ``df``, which may be computed from it.

    Returns the name of the previous version. Of two writers at once, the last one wins.
    A plain table of that name, made by other tools, is renamed first; only that once,
    readers can miss it for a moment.
    """
    spark = df.sparkSession
    version = f"{name}__v{time.strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:8]}"
    df.write.format("parquet").saveAsTable(version)
    previous = current_version(spark, name)
    if previous == name:
        previous = f"{version}_before"
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(previous)}")
    _show(spark, name, version)
    return previous


def replace_months(df: DataFrame, name: str, time_column: str = "ts") -> None:
    """Replace the calendar months that occur in ``df``, and only those, in table ``name``.

    A rerun of a job therefore stores nothing twice. The table is created if needed, with an
    added column ``month``, by which filters skip the files of other months; rows without a time
    share a month of their own. A month is cut by time into as many files as its rows need.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{column}` {kind}" for column, kind in df.dtypes)
        # The option lets an overwrite keep the partitions that it doesn't write.
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}, month DATE) USING parquet "
                  "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (month)")
    rows = df.withColumn("month", F.trunc(time_column, "month")).select(*spark.table(name).columns)
    rows.repartitionByRange("month", time_column).write.insertInto(name, overwrite=True)


def scan_months(spark: SparkSession, name: str, first: str, last: str) -> DataFrame:
    """Rows of the months from ``first`` to ``last`` (any day of them, as yyyy-MM-dd); other months aren't read."""
    month = lambda day: F.trunc(F.lit(day).cast("date"), "month")
    return spark.table(name).where(F.col("month").between(month(first), month(last)))
