"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the ``documents`` table of a data folder. Each stage takes
(spark, docs, data folder), works on all documents that the one before kept, and is written
as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import jobs, language_id, line_dedup, near_duplicates, packing, quality
from tally.sources.store import output_folder, save
from tally.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.35
"""Held-out documents in a learned language score 0.41 or more; texts in another one with
the same letters mostly stay below 0.3, a little higher if they are very short."""


def _pack(docs: DataFrame) -> DataFrame:
    """``docs`` as id, text and one column with the rest, so that no column an operator adds replaces another."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_packed"), *rest).alias("_rest"))


def _unpack(packed: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` from what ``_pack`` made."""
    return packed.select([name if name in ("doc_id", "text") else F.col(f"_rest.`{name}`") for name in like.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from the ``labels`` table.

    Null and empty texts are scored like others and usually go. Repeated rows share their
    fate. Without any quality label to learn from, all documents stay.
    """
    labels = read_table(spark, data_dir, "labels")
    if labels.where("quality is not null").where(~jobs.held_out(4, 2)).join(docs, "doc_id", "left_semi").isEmpty():
        return docs
    measured = save(quality.measure(docs.select("doc_id", "text")).drop("text"), output_folder(spark, "quality", None), "statistics")
    scored = quality.judge(_pack(docs), jobs.quality_model(measured, labels))
    return _unpack(scored.where(F.col("score") >= jobs.QUALITY_THRESHOLD), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without letters or like none of them go.

    Null and empty texts have no letters. If no document has a language to learn from, all stay.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs
    found = language_id.identify(_pack(docs), profiles)
    return _unpack(found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that many share; a document of such lines only is left out.

    ``n_chars`` follows the text. Null and empty texts stay as they are.
    """
    kept = line_dedup.drop_shared_lines(_pack(docs)).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    kept = _unpack(kept, docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact and near copies, the one with the smallest id.

    All empty texts are copies of each other; null texts are left alone.
    """
    return _unpack(near_duplicates.drop_near_duplicates(_pack(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents' tokens in sequences of 2048.

    A null or empty text has its end token only. Columns other than id and text don't matter.
    """
    return packing.pack(packing.cut_pieces(docs.select("doc_id", "text"), jobs.vocabulary(jobs.WORD_VOCABULARY), end_id=0))


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = output_folder(spark, "corpus-pipeline", None)
    for number, (_, stage) in enumerate(STAGES):
        docs = save(stage(spark, docs, data_dir), folder, f"stage-{number}")
    return docs
