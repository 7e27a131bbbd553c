"""Pack tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack: starting from the longest piece left, a subset-sum search over the
lengths still available finds the fullest combination for one sequence. The search runs
on the histogram of piece lengths, whose size is bounded by the sequence length however
many pieces there are, and every combination is used as often as the histogram allows.
Spark then deals the pieces of each length to the places planned for that length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tally.llm import bpe
from tally.llm.textbatch import in_small_batches
from tally.operators.layout import spread
from tally.sources.store import output_folder, save


def cut_pieces(docs: DataFrame, vocabulary: bytes, end_id: int, size: int = 2048,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens: key, piece, start, length and the CRC-32 of the ids.

    A document is the tokens of its text and ``end_id``; null texts count as empty. The
    checksum covers the ids as little-endian unsigned 32-bit integers. ``row`` tells
    apart documents with the same or no key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    stop = np.array([end_id], "<u4").tobytes()
    fields = [docs.select(F.col(key).alias("doc_id")).schema[0]]
    schema = StructType(fields + [StructField(name, LongType()) for name in ("piece", "start", "length", "ids_crc32")])

    def run(batches):
        codec = bpe.load(shared.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                rows, pieces = [], []
                for row, ids in enumerate(codec.encode(batch.column(1).to_pylist())):
                    ids += stop
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at:at + 4 * size]
                        rows.append(row)
                        pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                columns = [pa.array(x, pa.int64()) for x in zip(*pieces)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=schema.names)

    return spread(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))).mapInArrow(run, schema)


def fullest(seed: int, counts: list[int], size: int) -> list[int]:
    """Lengths that fill ``size`` best together with ``seed``, at most ``counts[n]`` of each length n.

    Sums that can be reached are bits of an integer; longer lengths are tried first.
    """
    room = size - seed
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in range(room, 0, -1):
        left, take = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & mask
            left, take = left - take, take * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, [seed]
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def plan(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first piece of that length, pieces, first sequence, offset).

    Pieces of one length are interchangeable: the place of piece number ``first + i`` is
    sequence ``first sequence + i`` at the given offset.
    """
    counts = [0] * (size + 1)
    for length, n in histogram.items():
        counts[length] = n
    used, places, sequence = [0] * (size + 1), [], 0
    for seed in range(size, 0, -1):
        while counts[seed]:
            counts[seed] -= 1
            chosen = fullest(seed, counts, size)
            counts[seed] += 1
            repeats = min(counts[length] // chosen.count(length) for length in set(chosen))
            offset = 0
            for length in chosen:
                places.append((length, used[length], repeats, sequence, offset))
                used[length] += repeats
                counts[length] -= repeats
                offset += length
            sequence += repeats
    return places


@in_small_batches
def pack(pieces: DataFrame, size: int = 2048, work_dir: str | None = None) -> DataFrame:
    """``pieces`` (with a column ``length`` from 1 to ``size``) with ``sequence_id`` and ``offset``.

    The pieces are written to ``work_dir`` (by default a new folder under
    ``spark.checkpoint.dir``), so that counting and placing them see the same rows. Only
    the histogram of lengths reaches the driver. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    # Spark numbers the pieces of each task. Doing that in Python would take a second worker for each task
    # that tokenizes, and all workers come to hold the tokenizer's tables.
    stored = save(pieces.withColumn("_row", F.monotonically_increasing_id()), output_folder(spark, "packing", work_dir), "pieces")
    stored = stored.withColumn("_task", F.shiftright("_row", 33))
    runs = stored.groupBy("length", "_task").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places: dict[int, list] = {length: [] for length in histogram}
    for length, *place in plan(histogram, size):
        places[length].append(place)
    shared = spark.sparkContext.broadcast({length: np.array(x, np.int64).T for length, x in places.items()})

    # Pieces of a length are numbered by task, then within the task, so a frequent length isn't one group.
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = runs.select("length", "_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    placed = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches):
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (len(names), len(names) + 1))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                begins, _, sequences, offsets = shared.value[int(n)]
                run = np.searchsorted(begins, number[rows], side="right") - 1
                sequence[rows] = sequences[run] + number[rows] - begins[run]
                offset[rows] = offsets[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(sequence), pa.array(offset)], names=placed.names)

    nth = F.row_number().over(Window.partitionBy("length", "_task").orderBy("_row")) - 1
    numbered = stored.withColumn("_nth", nth).join(first, ["length", "_task"]).select(
        *names, F.col("length").alias("_length"), (F.col("_first") + F.col("_nth")).alias("_number"))
    return numbered.mapInArrow(place, placed)
