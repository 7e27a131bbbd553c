"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (alignment, bit_sliced, bpe_codec, language_id, license_scan, line_dedup, merkle, mixing, multi_index, near_duplicates, packing,
                       quality, token_counts)
from tally.sources.store import output_folder, save
from tally.sources.tables import read_table

WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe_codec.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels are kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the highest quantised inner product for every 50th one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return bit_sliced.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where(~held_out(3, 1)))
    return language_id.identify(docs.select("doc_id", "text"), profiles).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def quality_model(measured: DataFrame, labels: DataFrame):
    """Trees fitted to measured documents outside the held-out fold that have a quality label."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return quality.fit_quality(measured.where(~held_out(4, 2)).select("doc_id", "statistics").join(marks, "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = save(quality.measure(docs).drop("text"), output_folder(spark, "quality", None), "statistics")
    scored = quality.score_quality(measured, quality_model(measured, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe_codec.round_trip_digests(docs, vocabulary(WORD_VOCABULARY)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest embeddings of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return multi_index.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its exact and near copies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), vocabulary(BYTE_VOCABULARY))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, lines dropped because others share them, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces = packing.cut_pieces(read_table(spark, data_dir, "documents"), vocabulary(WORD_VOCABULARY), end_id=0)
    return packing.pack(pieces)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, and where."""
    return license_scan.summarize(license_scan.scan(read_table(spark, data_dir, "documents")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document match, and how common their links are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment.align(docs, vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof that each document belongs to the corpus, tried on a copy in which a third were changed.

    The changed copy has lower-case letters in every document whose id's checksum 3 divides.
    """
    docs = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    now = F.when(changed, digest(F.translate("text", capitals, capitals.lower()))).otherwise(F.col("digest"))
    rows = docs.withColumn("digest", digest(F.col("text"))).select("doc_id", "lang", "digest", now.alias("now"))
    leaves, nodes = merkle.build(rows, tree="lang", key="doc_id", carried=["now"])
    proofs = merkle.prove(leaves, nodes, key="doc_id", presented="now")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 5, 2, 1 in turn."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")
