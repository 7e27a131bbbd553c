"""Saved-word listings, rankings and counts.

``saved_words`` holds one row per save: (word_id, user_id, word, hit_count), where
hit_count is the number of articles the search service reported when the word was
saved. Words are compared as exact text throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.ordinals import (
    broadcast_if_small,
    first_rows,
    with_global_position,
    with_position_within,
)



def listing_order() -> list:
    """Order of every saved-word view: highest hit count first, then oldest save."""
    return [F.col("hit_count").desc(), F.col("word_id").asc()]


# Rows on the first printed page of a listing.
PAGE_SIZE = 20


def trend_words(words: DataFrame) -> DataFrame:
    """Every saved row with its user, numbered in listing order (no grouping)."""
    ranked = with_global_position(words.select("word_id", "word", "user_id", "hit_count"),
                                  listing_order())
    return ranked.select("position", "word_id", "word", "user_id", "hit_count")


def all_words(words: DataFrame) -> DataFrame:
    """The administrator's listing: every saved row numbered in listing order."""
    ranked = with_global_position(words.select("word_id", "word", "hit_count"), listing_order())
    return ranked.select("position", "word_id", "word", "hit_count")


def top_words_page(words: DataFrame, with_users: bool = False, page_size: int = PAGE_SIZE) -> DataFrame:
    """The first printed page of the listing: the top ``page_size`` rows."""
    cols = ["word_id", "word", "user_id", "hit_count"] if with_users else ["word_id", "word", "hit_count"]
    page = first_rows(words.select(*cols), listing_order(), page_size)
    return page.select(F.col("position").cast("int").alias("position"), *cols)


def user_word_lists(words: DataFrame) -> DataFrame:
    """Each user's own rows in listing order, numbered per user."""
    ranked = with_position_within(words.select("user_id", "word_id", "word", "hit_count"),
                                  ["user_id"], listing_order())
    return ranked.select("user_id", "position", "word_id", "word", "hit_count")


def distinct_user_words(words: DataFrame) -> DataFrame:
    """Distinct (user_id, word, hit_count) triples."""
    return words.select("user_id", "word", "hit_count").distinct()


def user_word_extremes(words: DataFrame) -> DataFrame:
    """Per user, the distinct words at its highest ('most') and lowest ('least') hit count."""
    triples = words.select("user_id", "word", "hit_count").distinct()
    bounds = words.groupBy("user_id").agg(F.max("hit_count").alias("hi"), F.min("hit_count").alias("lo"))
    joined = triples.join(bounds, "user_id")
    extremes = F.array(
        F.when(F.col("hit_count") == F.col("hi"), F.lit("most")),
        F.when(F.col("hit_count") == F.col("lo"), F.lit("least")))
    return (joined.select("user_id", "word", "hit_count", F.explode(extremes).alias("extreme"))
            .where(F.col("extreme").isNotNull()))


def global_word_extremes(words: DataFrame) -> DataFrame:
    """Distinct words at the table's highest and lowest hit count."""
    hi = words.select(F.max("hit_count")).scalar()
    lo = words.select(F.min("hit_count")).scalar()
    extremes = F.array(
        F.when(F.col("hit_count") == hi, F.lit("most")),
        F.when(F.col("hit_count") == lo, F.lit("least")))
    candidates = words.where((F.col("hit_count") == hi) | (F.col("hit_count") == lo))
    return (candidates.select("word", "hit_count", F.explode(extremes).alias("extreme"))
            .where(F.col("extreme").isNotNull()).distinct())


def query_frequency(words: DataFrame) -> DataFrame:
    """Saves and distinct savers per word, flagging the most and least saved words."""
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("saves"),
                                         F.count_distinct("user_id").alias("users"))
    hi = per_word.select(F.max("saves")).scalar()
    lo = per_word.select(F.min("saves")).scalar()
    return per_word.select("word", "saves", "users",
                           (F.col("saves") == hi).alias("most"),
                           (F.col("saves") == lo).alias("least"))


# Words with at most about this many savers get an exact distinct count; above it the
# HyperLogLog++ estimate's 2% standard error keeps it well inside 10%.
EXACT_SAVERS_UP_TO = 1000


def approx_query_frequency(words: DataFrame, relative_error: float = 0.02,
                           exact_up_to: int = EXACT_SAVERS_UP_TO) -> DataFrame:
    """Exact saves and an estimate of distinct savers per word, within 10% on every row.

    A sketch's absolute error matters most for small counts (one register collision
    turns 5 savers into 4), so words with few savers are counted exactly, however often
    they were saved; repeated saves are dropped inside every task before the shuffle.
    Words with many savers keep their HyperLogLog++ estimate.
    """
    per_word = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("saves"),
        F.approx_count_distinct("user_id", relative_error).alias("_estimate"))
    tail = per_word.where(F.col("_estimate") <= exact_up_to).select("word")
    exact = (words.join(tail, "word", "left_semi").groupBy("word")
             .agg(F.count_distinct("user_id").alias("_exact")))
    return per_word.join(exact, "word", "left").select(
        "word", "saves", F.coalesce("_exact", "_estimate").cast("double").alias("users_estimate"))


def related_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that the same users saved, the first in code point order first.

    ``users_both`` saved both words and ``users_either`` at least one. Repeated saves are
    dropped before the self-join, and pairs are counted inside every task before they are
    shuffled, so what moves grows with distinct pairs.
    """
    saves = words.select("user_id", "word").distinct()
    savers = saves.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    pairs = (saves.withColumnRenamed("word", "word_a").join(saves.withColumnRenamed("word", "word_b"), "user_id")
             .where(F.col("word_a") < F.col("word_b"))
             .groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("users_both")))
    return (pairs.join(savers.select(F.col("word").alias("word_a"), F.col("n").alias("_a")), "word_a")
            .join(savers.select(F.col("word").alias("word_b"), F.col("n").alias("_b")), "word_b")
            .select("word_a", "word_b", "users_both", (F.col("_a") + F.col("_b") - F.col("users_both")).alias("users_either")))


def saved_word_counts(words: DataFrame, directory: DataFrame) -> DataFrame:
    """Saved rows per active user (``deleted`` false), zero included."""
    counts = words.groupBy("user_id").agg(F.count(F.lit(1)).alias("saved_count"))
    active = directory.where(F.col("deleted") == F.lit(False)).select("user_id")
    return (active.join(counts, "user_id", "left")
            .select("user_id", F.coalesce("saved_count", F.lit(0)).cast("bigint").alias("saved_count")))


def orphan_saved_words(words: DataFrame, directory: DataFrame) -> DataFrame:
    """Saved rows whose owner is not an active user, with the reason.

    reason: 'unknown_user' (no users row), 'deleted_user' (deleted true) or
    'unmarked_user' (deleted NULL). Such rows still appear in listings and
    trends, so this is the list to review before purging or reassigning them.
    """
    owners = directory.select("user_id", F.col("deleted").alias("_deleted"), F.lit(True).alias("_known"))
    joined = words.join(owners, "user_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_user"))
              .when(F.col("_deleted").isNull(), F.lit("unmarked_user"))
              .when(F.col("_deleted"), F.lit("deleted_user")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("word_id", "user_id", "word", "hit_count", "reason"))
