"""Drop lines that many documents share.

A line's key is the line without white space at its ends, A-Z lower-cased. Long keys that
enough documents hold keep their lines in one document only, the one with the largest
key column. The documents never join the lines: frequent lines go into a sharded minimal
perfect hash with arrays of fingerprints, document counts and owners, which every task
probes for the lines of its own documents.
"""

from __future__ import annotations

import hashlib
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tally.llm.minimal_hash import ShardedIndex, build_shard
from tally.llm.textbatch import append_columns, in_small_batches
from tally.operators.layout import spread
from tally.sources.store import output_folder, save

BLANKS = b" \t\n\v\f\r"
SHARD_LINES = 200_000
"""Frequent lines per shard, about."""
NO_OWNER = np.iinfo(np.int64).min


def line_keys(text: str | None, least: int) -> list[bytes | None]:
    """Keys of a text's lines; None for keys of fewer than ``least`` code points."""
    keys = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip(BLANKS)
        keys.append(line if len(line) >= least and (len(line) >= 4 * least or len(line.decode()) >= least) else None)
    return keys


@dataclass
class FrequentLines:
    """Lines by the slots of a minimal perfect hash."""

    index: ShardedIndex
    prints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    def owner(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which lines, given as pairs of 64-bit hashes, are frequent, and the document that keeps each."""
        if not len(self.prints) or not len(digests):
            return np.zeros(len(digests), bool), np.zeros(len(digests), np.int64)
        slots = self.index.slots(digests[:, 0])
        return (slots >= 0) & (self.prints[slots] == digests[:, 1]), self.owners[slots]


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh3_128_digest(key) for key in keys]), "<u8").reshape(-1, 2)


def count_lines(docs: DataFrame, least_length: int, least_docs: int, key: str, text: str) -> DataFrame:
    """Lines that at least ``least_docs`` documents hold: ``h``, ``print``, ``n`` and ``owner``."""
    source = spread(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")))
    schema = "h long, print long, id long, n long"

    def run(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                lines, sizes = [], []
                for value in batch.column(1).to_pylist():
                    own = set(line_keys(value, least_length)) - {None}
                    lines += own
                    sizes.append(len(own))
                digests = _digests(lines).view(np.int64)
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), sizes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[:, 0]), pa.array(digests[:, 1]), ids, pa.array(np.ones(len(lines), np.int64))], names=["h", "print", "id", "n"])

    lines = source.mapInArrow(run, schema)
    return lines.groupBy("h", "print").agg(F.sum("n").alias("n"), F.max("id").alias("owner")).where(F.col("n") >= least_docs)


def build_index(lines: DataFrame, n_lines: int) -> DataFrame:
    """Shards of the perfect hash, each with its arrays: (``shard``, ``data``)."""
    shards = shard_count(n_lines)

    def build(table: pa.Table) -> pa.Table:
        # Of lines with equal first hashes, expected once in some 10**9 lines, one is indexed and the others stay.
        keys, first = np.unique(table["h"].to_numpy().view(np.uint64), return_index=True)
        table = table.take(pa.array(first))
        sizes, bits, slots = build_shard(keys)
        order = np.argsort(slots)
        arrays = [table[name].to_numpy()[order] for name in ("print", "n")] + [table["owner"].fill_null(int(NO_OWNER)).to_numpy()[order]]
        return pa.table({"shard": [table["shard"][0].as_py()], "data": [pickle.dumps((sizes, bits, *arrays))]},
                        schema=pa.schema([("shard", pa.int64()), ("data", pa.binary())]))

    return lines.withColumn("shard", F.pmod("h", F.lit(shards))).groupBy("shard").applyInArrow(build, "shard long, data binary")


def shard_count(n_lines: int) -> int:
    """A power of two, so that a shard's number is the low bits of the hash."""
    return 1 << max(0, (n_lines - 1) // SHARD_LINES).bit_length()


def load_index(rows: list, shards: int) -> FrequentLines:
    """The probing structure from shard rows; a shard may be missing."""
    empty = (np.zeros(0, np.int64), np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 3)
    parts = {row["shard"]: pickle.loads(row["data"]) for row in rows}
    parts = [parts.get(i, empty) for i in range(shards)]
    prints, counts, owners = (np.concatenate([p[i] for p in parts]) for i in (2, 3, 4))
    return FrequentLines(ShardedIndex.join([p[:2] for p in parts]), prints.view(np.uint64), counts, owners)


def _rewrite(docs: DataFrame, lines: FrequentLines, least_length: int, key: str, text: str) -> DataFrame:
    """One pass that drops the given lines from all documents but their owners."""
    shared = docs.sparkSession.sparkContext.broadcast(lines)

    def compute(batch: pa.RecordBatch) -> list:
        texts, totals, dropped = [], [], []
        owners = batch.column(key).cast(pa.int64()).fill_null(int(NO_OWNER)).to_numpy()
        for begin in range(0, batch.num_rows, 1000):
            values = batch.column(text).slice(begin, 1000).to_pylist()
            keys = [line_keys(value, least_length) for value in values]
            frequent, owner = shared.value.owner(_digests([k for x in keys for k in x if k is not None]))
            sizes = [sum(k is not None for k in x) for x in keys]
            drops = frequent & (owner != np.repeat(owners[begin:begin + 1000], sizes))
            at = 0
            for value, own, size in zip(values, keys, sizes):
                flags = drops[at:at + size]
                at += size
                totals.append(len(own))
                dropped.append(int(flags.sum()))
                if dropped[-1]:
                    flag = iter(flags.tolist())
                    value = "\n".join([line for line, k in zip(value.split("\n"), own) if k is None or not next(flag)])
                texts.append(value)
        return [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]

    return append_columns(docs, [StructField(text, StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())], compute)


@in_small_batches
def drop_shared_lines(docs: DataFrame, least_length: int = 40, least_docs: int = 5, key: str = "doc_id", text: str = "text",
                      lines_at_once: int = 2_000_000, work_dir: str | None = None) -> DataFrame:
    """``docs`` without the long lines that many documents share.

    Keys of at least ``least_length`` code points, found in at least ``least_docs`` rows,
    keep their lines only in the row with the largest ``key``. The text is replaced;
    ``n_lines`` (before dropping) and ``n_dropped`` are added. A null text stays null and
    counts as one empty line; a null key never owns a line while another row has one.
    Rows that share the largest key all keep the line.

    The index holds frequent lines only, 30 bytes each. Up to ``lines_at_once`` of them are
    broadcast; more are worked off in several passes over the documents.
    """
    spark = docs.sparkSession
    folder = output_folder(spark, "line-dedup", work_dir)
    lines = save(count_lines(docs, least_length, least_docs, key, text), folder, "lines")
    n_lines = lines.count()
    shards = shard_count(n_lines)
    index = save(build_index(lines, n_lines), folder, "index")
    together = max(1, lines_at_once // SHARD_LINES)
    out = None
    for first in range(0, shards, together):
        rows = index.where(F.col("shard").between(first, first + together - 1)).collect()
        if out is not None:
            out = save(out, folder, f"pass-{first}").withColumnsRenamed({"n_lines": "_lines", "n_dropped": "_dropped"})
        out = _rewrite(docs if out is None else out, load_index(rows, shards), least_length, key, text)
        if first:
            out = out.withColumns({"n_lines": F.col("_lines"), "n_dropped": F.col("n_dropped") + F.col("_dropped")}).drop("_lines", "_dropped")
    return out
