"""Mix sources to target weights, to the word.

Every row gets a hash-random key. Within each source, rows stand in the order of their keys,
which are cut into ranges; a running sum inside each range plus the sums of the ranges before
it gives every row its place in the source. The source's budget is then cut off exactly:
whole passes over the source first, then the rows whose place lies before what is left.

All steps are DataFrame functions. A hot source is spread over as many ranges as its rows fill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.keys import without_null
from tally.operators.ordinals import with_global_position
from tally.sources.store import output_folder, save

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 10_000
"""Rows of the largest ranges of random keys, about."""
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: str) -> Column:
    """Words of a text: runs of anything but ASCII white space. A null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: Sequence[int], most_passes: int) -> DataFrame:
    """The target of each source: (``source``, ``source_size``, ``target``) from (``source``, ``source_size``).

    ``share`` times all sizes is dealt by weight; sources take the weights in turn, by code
    point, a null source last. No target exceeds ``most_passes`` times its source's size;
    what that leaves over goes to the other sources by weight.
    """
    turn = with_global_position(sizes, [F.col("source").isNull(), F.col("source")], "turn")
    weighed = turn.select("source", "source_size", F.array(*map(F.lit, weights))[((F.col("turn") - 1) % len(weights)).cast("int")].alias("weight"))
    most = F.col("source_size") * most_passes
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0  # words for each unit of weight
    while level > before:
        full = most <= level * F.col("weight")
        capped, free = weighed.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        before, level = level, max(level, (share * total - (capped or 0)) / free)
    return weighed.select("source", "source_size", F.least(most.cast("double"), level * F.col("weight")).alias("target"))


def mix(docs: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1), most_passes: int = 2, seed: int = 0,
        carried: Sequence[str] = (), key: str = "doc_id", text: str = "text", source: str = "source",
        work_dir: str | None = None) -> DataFrame:
    """How many words the mix takes of every document.

    Columns: key, source, those ``carried`` along, ``size`` (words), ``source_size``,
    ``target`` (the source's, see ``source_targets``) and ``taken``. The taken words of a
    source add up to its target, rounded: a document taken in one more pass than another
    counts that often, and the one at the end of the budget is taken in part. Reruns
    with the same ``seed`` take the same words.

    Null and empty texts have no words. A null source is a source of its own. Repeated
    rows each count. Columns of ``docs`` that aren't asked for are left out, so their names
    don't matter; a ``carried`` column must not have the name of a new one.
    """
    spark = docs.sparkSession
    folder = output_folder(spark, "mix", work_dir)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)
    sized = save(docs.select(F.col(key), F.col(source).alias("source"), *carried, word_count(text).alias("size"), draw.alias("_draw")), folder, "sizes")
    ranges = 1 + sized.count() // RANGE_ROWS
    placed = sized.withColumn("_source", without_null("source")).withColumn("_range", F.shiftright(F.shiftright("_draw", 31) * ranges, 32))

    totals = save(placed.groupBy("_source", "_range").agg(F.first("source").alias("source"), F.sum("size").alias("n")), folder, "ranges")
    targets = source_targets(totals.groupBy("source").agg(F.sum("n").alias("source_size")), share, weights, most_passes)
    targets = save(targets.withColumn("_source", without_null("source")).drop("source"), folder, "targets")
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start")).join(targets, "_source")

    # Rows that tie in all of these are the same but for carried columns, so any order takes the same words.
    ahead = Window.partitionBy("_source", "_range").orderBy("_draw", "size", key).rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("_start") + F.coalesce(F.col("_ahead"), F.lit(0))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - place))
    return (placed.withColumn("_ahead", F.sum("size").over(ahead)).join(starts, ["_source", "_range"])
            .select(key, F.col("source").alias(source), *carried, "size", "source_size", "target", (passes * F.col("size") + rest).cast("long").alias("taken")))


def passes(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The texts of a mix: a row for each time that a document is taken, numbered by ``epoch`` from 0.

    ``mixed`` comes from ``mix`` with the text carried along. A text taken in part ends after
    its last taken word. Documents of which nothing is taken have no row.
    """
    size, taken = F.col("size"), F.col("taken")
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.ceil(taken / size) - 1).cast("int"))))
    left = F.least(size, taken - F.col("epoch") * size)
    part = F.array_join(F.slice(F.split(text, _WORD_END), 1, left.cast("int")), "")
    return rows.withColumn(text, F.when(left == size, F.col(text)).otherwise(part))
