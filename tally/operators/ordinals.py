"""Gap-free numbering, deduplication and size-checked broadcasts.

A window without PARTITION BY, or one partitioned by a hot key, runs in a single
task. The helpers here number rows through a range-partitioned sort instead:
each partition numbers its own rows and adds the row count of the partitions
before it, which is a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_root

_ROWID = "_tally_rowid"
_PART = "_tally_part"
_LOCAL = "_tally_local"
_OFFSET = "_tally_offset"
_KEY_FIRST = "_tally_key_first"

# Small sides up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000
# The same for rows of several columns, such as names and digests. A broadcast passes through
# the driver, and these tables grow with the users.
WIDE_ROW_LIMIT = 100_000


def dedupe_by(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key; used where repeated deliveries are identical copies."""
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the highest ``order`` value.

    Planned as a partial aggregation, so a hot key is reduced inside every task
    before the shuffle instead of being gathered into one.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_tally_best"))
    return best.select(*keys, *[F.col(f"_tally_best.{c}").alias(c) for c in others])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition and sort by ``order``, tag each row with (partition, local index)
    and checkpoint, so the tags stay fixed if tasks are re-run."""
    checkpoint_root(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_ROWID, F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    return (ranged
            .withColumn(_PART, F.shiftrightunsigned(F.col(_ROWID), 33))
            .withColumn(_LOCAL, F.col(_ROWID).bitwiseAND(F.lit((1 << 33) - 1)))
            .drop(_ROWID))


def _offsets(ranged: DataFrame, flag: str | None = None) -> DataFrame:
    """Rows (and flagged rows) before each partition: one row per partition, so the
    table is bounded by the partition count and always safe to broadcast."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if flag:
        aggs.append(F.count(F.when(F.col(flag), 1)).alias("_f"))
    counts = ranged.groupBy(_PART).agg(*aggs).collect()
    rows, before, flagged = [], 0, 0
    for row in sorted(counts, key=lambda r: r[_PART]):
        rows.append((row[_PART], before, flagged))
        before += row["_n"]
        flagged += row["_f"] if flag else 0
    schema = f"{_PART} bigint, {_OFFSET} bigint, _tally_flag_offset bigint"
    return F.broadcast(ranged.sparkSession.createDataFrame(rows, schema))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3... over all rows in ``order``.

    ``order`` must be a total order (end it with a unique column) so the numbering is
    deterministic.
    """
    ranged = _ranged(df, order, num_partitions)
    return (ranged.join(_offsets(ranged), _PART)
            .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
            .drop(_PART, _LOCAL, _OFFSET))


def with_position_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "position", num_partitions: int | None = None,
                         count_flag: str | None = None, count_name: str | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3... within each ``keys`` group in ``order``.

    Equivalent to ``row_number() OVER (PARTITION BY keys ORDER BY order)`` without
    sending a whole group to one task: rows are numbered globally in (keys, order),
    and each key's first number is found per (partition, key) piece, so a key that
    spans many partitions is handled by many tasks.

    With ``count_flag`` (a boolean column), also adds ``count_name`` = the number of
    flagged rows of the key up to and including this row, from the same sorted pass.
    """
    ranged = _ranged(df, [F.col(k) for k in keys] + list(order), num_partitions)
    numbered = (ranged.join(_offsets(ranged, count_flag), _PART)
                .withColumn("_tally_global", F.col(_OFFSET) + F.col(_LOCAL)))
    piece_aggs = [F.min("_tally_global").alias("_tally_piece_first")]
    if count_flag:
        # Flagged rows before each row of a partition; the window never spans more
        # than one range partition, whose size the range split keeps balanced.
        local_order = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
        flagged = F.when(F.col(count_flag), 1).otherwise(0)
        numbered = numbered.withColumn(
            "_tally_flags", F.col("_tally_flag_offset") + F.sum(flagged).over(local_order))
        piece_aggs.append(F.min_by(F.col("_tally_flags") - flagged, "_tally_global").alias("_tally_piece_flags"))
    pieces = numbered.groupBy(_PART, *keys).agg(*piece_aggs)
    key_aggs = [F.min("_tally_piece_first").alias(_KEY_FIRST)]
    if count_flag:
        key_aggs.append(F.min_by("_tally_piece_flags", "_tally_piece_first").alias("_tally_key_flags"))
    key_first = pieces.groupBy(*keys).agg(*key_aggs)
    piece_first = pieces.join(key_first, list(keys), "inner").select(
        _PART, *keys, _KEY_FIRST, *(["_tally_key_flags"] if count_flag else []))
    out = (numbered.join(broadcast_if_small(piece_first, WIDE_ROW_LIMIT), [_PART, *keys], "inner")
           .withColumn(name, F.col("_tally_global") - F.col(_KEY_FIRST) + 1))
    if count_flag:
        out = out.withColumn(count_name or "flagged", F.col("_tally_flags") - F.col("_tally_key_flags"))
    return out.drop(_PART, _LOCAL, _OFFSET, "_tally_flag_offset", "_tally_global", _KEY_FIRST,
                    "_tally_flags", "_tally_key_flags")


def assign_ids(new_rows: DataFrame, existing_ids: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Give ``new_rows`` consecutive ids after the largest id in ``existing_ids``.

    ``existing_ids`` is a one-column DataFrame of ids in use (empty means start at 1);
    new ids follow ``order``, which must be a total order.
    """
    base = existing_ids.select(F.coalesce(F.max(existing_ids.columns[0]), F.lit(0))).scalar()
    numbered = with_global_position(new_rows, order, name="_tally_n")
    return numbered.withColumn(name, F.col("_tally_n") + base).drop("_tally_n")


def first_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``name`` = 1..k (a top-k, planned as
    TakeOrderedAndProject, so each task keeps only its own best ``k``)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
