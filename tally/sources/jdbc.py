"""Relational databases over JDBC: parallel range reads and table publishing.

Credentials and connection properties always come from the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Session settings naming the bank's relational database, for jobs that publish to it.
URL_SETTING = "spark.tally.jdbc.url"
PROPERTY_SETTINGS = {"driver": "spark.tally.jdbc.driver", "user": "spark.tally.jdbc.user",
                     "password": "spark.tally.jdbc.password"}


def configured_database(spark: SparkSession) -> tuple[str | None, dict[str, str]]:
    """(url, properties) from the session's settings; url is None when not configured."""
    url = spark.conf.get(URL_SETTING, None)
    props = {}
    for key, setting in PROPERTY_SETTINGS.items():
        value = spark.conf.get(setting, None)
        if value:
            props[key] = value
    return url, props


def key_range(spark: SparkSession, url: str, table: str, column: str,
              properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``; the aggregate is pushed to the database,
    which quotes the column in its own dialect."""
    table_df = spark.read.option("pushDownAggregate", "true").jdbc(url, table, properties=properties)
    bounds = table_df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return bounds["lo"], bounds["hi"]


# A bucket of keys that holds too many rows is split into this many smaller ones.
SPLIT = 64


def _dialect(spark: SparkSession, url: str):
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)


def range_starts(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                 properties: dict[str, str]) -> list[int]:
    """Keys at which to cut ``table`` into at most ``num_partitions`` ranges of about equally many rows.

    The database counts the rows of equally wide buckets of keys. Only buckets that hold more than
    a quarter of a range are counted again in smaller pieces, so a dense stretch of keys costs a few
    more counts, and what comes back is bounded by the number of ranges. Rows that share one key
    stay together.
    """
    lo, hi = key_range(spark, url, table, column, properties)
    if lo is None or num_partitions < 2:
        return []
    lo, hi = int(lo), int(hi)
    key, width = _dialect(spark, url).quoteIdentifier(column), 1
    while width * SPLIT <= hi - lo:
        width *= SPLIT
    counted, open_ranges, most = {}, [(lo, hi + 1)], None
    while open_ranges:
        where = " OR ".join(f"({key} >= {begin} AND {key} < {end})" for begin, end in open_ranges)
        counts = (f"(SELECT bucket, COUNT(*) AS n FROM (SELECT FLOOR(({key} - {lo}) / {width}) AS bucket "
                  f"FROM {table} WHERE {where}) buckets GROUP BY bucket) counts")
        found = {lo + int(row[0]) * width: int(row[1]) for row in spark.read.jdbc(url, counts, properties=properties).collect()}
        most = most or sum(found.values()) / num_partitions
        heavy = sorted(begin for begin, n in found.items() if width > 1 and n > most / 4)
        counted |= {begin: n for begin, n in found.items() if begin not in set(heavy)}
        open_ranges = [(begin, begin + width) for begin in heavy]
        width //= SPLIT
    starts, rows, before = [], 0, 0
    for begin, n in sorted(counted.items()):
        # A range ends where the rows so far come closest to a whole number of shares.
        if before and rows + n / 2 > most * (len(starts) + 1) and len(starts) < num_partitions - 1:
            starts.append(begin)
        rows, before = rows + n, n
    return starts


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int, properties: dict[str, str], schema: str | None = None) -> DataFrame:
    """Read ``table`` in up to ``num_partitions`` parallel ranges of about equally many rows.

    The first range is open below and takes NULL keys, and the last is open above, so every
    row is read exactly once, also rows that arrive after the ranges were chosen.
    """
    reader = spark.read
    if schema:
        reader = reader.option("customSchema", schema)
    starts = range_starts(spark, url, table, partition_column, num_partitions, properties)
    if not starts:
        return reader.jdbc(url, table, properties=properties)
    key = _dialect(spark, url).quoteIdentifier(partition_column)
    inner = [f"{key} >= {begin} AND {key} < {end}" for begin, end in zip(starts, starts[1:])]
    ranges = [f"{key} < {starts[0]} OR {key} IS NULL", *inner, f"{key} >= {starts[-1]}"]
    return reader.jdbc(url, table, predicates=ranges, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               column_types: str | None = None, truncate: bool = True) -> None:
    """Append to or replace (``mode='overwrite'``) a database table; errors propagate.

    With ``truncate`` an overwrite empties the existing table and keeps its
    definition; ``column_types`` declares column types when Spark creates it.
    """
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if mode == "overwrite" and truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties)


def _in_one_transaction(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> list[int]:
    """Run ``statements`` on one connection; all take effect or none. Returns the rows each one changed."""
    jvm = spark.sparkContext._jvm
    settings = jvm.org.apache.spark.api.python.PythonUtils.toScalaMap(dict(properties))
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(url, "unused", settings)
    connection = _dialect(spark, url).createConnectionFactory(options).apply(-1)
    try:
        connection.setAutoCommit(False)
        try:
            statement = connection.createStatement()
            changed = [statement.executeUpdate(sql) for sql in statements]
            connection.commit()
            return changed
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()


def publish_changes(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str],
                    text_bytes: int = 4000) -> tuple[int, int]:
    """Make ``table`` hold the rows of ``df`` by changing only the rows that differ.

    Spark writes the rows to a staging table in parallel. One transaction then deletes the
    rows that ``df`` doesn't have and inserts those that are new, so readers see the old rows or
    the new ones, never an empty table, and publishing again changes nothing. Returns the
    numbers of deleted and inserted rows; a changed row counts in both.

    ``key`` identifies a row. Equal rows are stored once, as a repeated task may have
    staged them twice. Texts are compared as VARCHAR, since some databases can't compare
    large objects; one of more than ``text_bytes`` bytes raises an error. A missing table is
    created; give a large one an index on ``key``.
    """
    spark = df.sparkSession
    quote = _dialect(spark, url).quoteIdentifier
    texts = {name for name, kind in df.dtypes if kind == "string"}
    staging = f"staging_{uuid.uuid4().hex[:12]}"
    # Appending no rows creates the table if it doesn't exist.
    write_jdbc(spark.createDataFrame([], df.schema), url, table, properties,
               column_types=", ".join(f"{name} VARCHAR({text_bytes})" for name in sorted(texts)))
    too_long = F.raise_error(F.lit(f"a text for {table} has more than {text_bytes} bytes"))
    checked = df.withColumns({c: F.when(F.octet_length(c) > text_bytes, too_long).otherwise(F.col(c)) for c in texts})

    def value(source: str, name: str) -> str:
        # One character more, so that a longer text already in the table differs from its beginning.
        column = f"{source}.{quote(name)}"
        return f"CAST({column} AS VARCHAR({text_bytes + 1}))" if name in texts else column

    write_jdbc(spark.createDataFrame([], df.schema), url, staging, properties)
    try:
        write_jdbc(checked, url, staging, properties)
        same = " AND ".join([f"{value(table, key)} = {value(staging, key)}"] + [
            f"({value(table, c)} = {value(staging, c)} OR ({table}.{quote(c)} IS NULL AND {staging}.{quote(c)} IS NULL))" for c in df.columns if c != key])
        if key not in texts:
            _in_one_transaction(spark, url, properties, [f"CREATE INDEX {staging}_key ON {staging} ({quote(key)})"])
        deleted, inserted = _in_one_transaction(spark, url, properties, [
            f"DELETE FROM {table} WHERE NOT EXISTS (SELECT 1 FROM {staging} WHERE {same})",
            f"INSERT INTO {table} ({', '.join(map(quote, df.columns))}) SELECT DISTINCT {', '.join(value(staging, c) for c in df.columns)} "
            f"FROM {staging} WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {same})"])
    finally:
        _in_one_transaction(spark, url, properties, [f"DROP TABLE {staging}"])
    return deleted, inserted
