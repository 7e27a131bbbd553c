"""An index of word positions, from which words and phrases are counted without the articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import tokens
from tally.operators.layout import spread
from tally.operators.ordinals import broadcast_if_small
from tally.operators.relevancy import term_phrases


def index_positions(articles: DataFrame) -> DataFrame:
    """(word, doc_id, published, positions) for every distinct token of every article.

    Positions count an article's tokens from 1 and ascend. Each task gathers the positions
    of its own articles, so what is shuffled is one row per word and article.
    """
    found = spread(articles.where(F.col("text").isNotNull()).select("doc_id", "published", "text")).select(
        "doc_id", "published", F.posexplode(tokens("text")).alias("at", "word"))
    return found.groupBy("word", "doc_id", "published").agg(F.array_sort(F.collect_list(F.col("at") + 1)).alias("positions"))


def store_order(index: DataFrame) -> DataFrame:
    """``index`` laid out for storage: a word's rows lie together, a frequent word's in several files.

    Parquet keeps the smallest and largest word of each row group, so a lookup reads few of them.
    """
    return index.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id")


def count_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, article_count) for every distinct non-NULL term, from the index alone.

    A phrase starts where each of its tokens, moved back by its place in the phrase, stands.
    """
    phrases = term_phrases(terms)
    wanted = phrases.where("n > 0").select("phrase", "n").distinct().select("phrase", "n", F.posexplode(F.split("phrase", " ")).alias("place", "word"))
    found = index.join(broadcast_if_small(wanted), "word").select("phrase", "n", "doc_id", F.transform("positions", lambda at: at - F.col("place")).alias("starts"))
    starts = F.aggregate(F.slice("all", 2, F.col("n")), F.col("all")[0], F.array_intersect)
    matched = (found.groupBy("phrase", "n", "doc_id").agg(F.collect_list("starts").alias("all"))
               .where((F.size("all") == F.col("n")) & (F.size(starts) > 0)))
    counts = matched.groupBy("phrase").agg(F.count(F.lit(1)).alias("article_count"))
    return phrases.join(counts, "phrase", "left").select("term", F.coalesce("article_count", F.lit(0)).cast("bigint").alias("article_count"))
