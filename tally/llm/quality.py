"""Quality scores of documents by gradient-boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from tally.llm.boosted_trees import BoostedTrees, fit
from tally.llm.textbatch import append_columns, flat_text, word_hashes

SAMPLE = 50_000
"""Labelled rows that the trees are fitted to, at most about."""

# Kinds of bytes whose shares of a text are features.
KINDS = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "other letter": range(0x80, 0x100),
    "blank": b" \t\r\v\f", "line end": b"\n", "stop": b".", "comma": b",", "mark": b"!?", "bar": b"|", "quote": b"\"'()-:;",
    "sign": b"#$%&*+/<=>@[\\]^_`{}~",
}


def statistics(column: pa.Array) -> np.ndarray:
    """A row of finite numbers for each whole text; null and empty texts have zeros."""
    data, offsets = flat_text(column)
    sizes = np.diff(offsets)
    kind = np.full(256, len(KINDS), np.uint8)
    for i, members in enumerate(KINDS.values()):
        kind[list(members)] = i
    words, bounds = word_hashes(column)
    repeats = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])
    rows = np.zeros((len(sizes), len(KINDS) + 6))
    for i, (begin, end, first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist())):
        if begin == end:
            continue
        shares = np.bincount(kind[data[begin:end]], minlength=len(KINDS) + 1) / (end - begin)
        n = last - first
        distinct = len(np.unique(words[first:last]))
        again = repeats[last] - repeats[first + 1] if n > 1 else 0
        rows[i] = [*shares, np.log1p(end - begin), np.log1p(n), (end - begin) / max(n, 1), distinct / max(n, 1), again / max(n, 1)]
    return rows


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the array column ``statistics``; zeros for null and empty texts.

    A column of that name is replaced.
    """

    def compute(batch: pa.RecordBatch) -> list:
        rows = [statistics(batch.column(text).slice(i, 1000)) for i in range(0, batch.num_rows, 1000)]
        flat = np.concatenate(rows) if rows else np.zeros((0, len(KINDS) + 6))
        return [pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32)), pa.array(flat.ravel()))]

    return append_columns(docs, [StructField("statistics", ArrayType(DoubleType()))], compute)


def fit_quality(measured: DataFrame, label: str = "quality", sample: int = SAMPLE) -> BoostedTrees:
    """Trees fitted to the rows of ``measured`` whose label is 0 or 1.

    Of more than ``sample`` such rows, a share is taken by the hash of their statistics,
    so that about ``sample`` rows reach the driver.
    """
    labelled = measured.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("double").alias("label"))
    share = min(1.0, sample / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()
    x = np.array(chosen["statistics"].tolist(), float).reshape(len(chosen), len(KINDS) + 6)
    order = np.lexsort([*x.T, chosen["label"]])  # the same trees however the rows arrive
    return fit(x[order], chosen["label"].to_numpy(float)[order])


def score_quality(measured: DataFrame, model: BoostedTrees) -> DataFrame:
    """``measured`` with ``score``, the probability of label 1; a column of that name is replaced."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        flat = batch.column("statistics").flatten().to_numpy(zero_copy_only=False)
        return [pa.array(shared.value.score(flat.reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1))))]

    return append_columns(measured, [StructField("score", DoubleType())], compute)


def judge(docs: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, measuring and scoring each text in one go.

    Null and empty texts have a score too; repeated rows share theirs. A column named
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        scores = [shared.value.score(statistics(batch.column(text).slice(i, 1000))) for i in range(0, batch.num_rows, 1000)]
        return [pa.array(np.concatenate(scores) if scores else np.zeros(0))]

    return append_columns(docs, [StructField("score", DoubleType())], compute)
