"""Exact top-k search by integer inner product over a bit-sliced index.

A block of rows stores each quantised component as slices: one bitmap over the rows for
every binary digit. A query adds the slices, weighted by its own digits, with bitwise
full adders, so 64 rows are summed by each machine operation. The sum is again a set of
slices. Reading it from the most significant slice down splits the rows into those surely
among the best, those out, and those that tie at the boundary, which are settled exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.vectors import best_matches, matrix, usable_vectors

BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 128


class SlicedBlock:
    """Bit slices of up to some ten thousand rows of integers; rows are in ascending order of id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.least = values.min(axis=0)
        raised = values - self.least
        self.digits = max(1, int(raised.max()).bit_length())
        words = -(-len(ids) // 64)
        self.rows = self._pack(np.ones(len(ids), bool), words)
        slices = np.stack([[self._pack(column >> digit & 1, words) for digit in range(self.digits)] for column in raised.T])
        # A negative weight adds the complement, so that no slice has a negative weight.
        self.slices = np.stack([slices, ~slices])

    @staticmethod
    def _pack(bits: np.ndarray, words: int) -> np.ndarray:
        return np.pad(np.packbits(bits.astype(bool), bitorder="little"), (0, 8))[:8 * words].view(np.uint64)

    def add(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of all rows' inner products with ``query``, lowest first, and what to add to their sum."""
        weights, negative = np.abs(query), (query < 0).astype(np.int64)
        constant = int(query @ self.least) - int(weights[query < 0].sum()) * ((1 << self.digits) - 1)
        waiting: dict[int, list[np.ndarray]] = {}
        for digit in range(int(weights.max(initial=0)).bit_length()):
            which = np.flatnonzero(weights >> digit & 1)
            for own in range(self.digits if len(which) else 0):
                waiting.setdefault(digit + own, []).append(self.slices[negative[which], which, own])
        out, power = [], 0
        while waiting:
            planes = np.concatenate(waiting.pop(power, [np.zeros((1, len(self.rows)), np.uint64)]))
            while len(planes) > 1:
                third = len(planes) // 3
                if third:
                    a, b, c = planes[:third], planes[third:2 * third], planes[2 * third:3 * third]
                    both = a ^ b
                    planes, carry = np.concatenate([both ^ c, planes[3 * third:]]), (a & b) | (both & c)
                else:
                    planes, carry = planes[:1] ^ planes[1:], planes[:1] & planes[1:]
                waiting.setdefault(power + 1, []).append(carry)
            out.append(planes[0])
            power += 1
        return out, constant

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` rows with the highest inner products, without row ``own``."""
        slices, constant = self.add(query)
        open_, sure = self.rows.copy(), np.zeros_like(self.rows)
        at = np.searchsorted(self.ids, own)
        if at < len(self.ids) and self.ids[at] == own:
            open_[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
        wanted = k
        for bits in reversed(slices):
            high = open_ & bits
            n = int(np.bitwise_count(high).sum())
            if n > wanted:
                open_ = high
            else:
                sure, open_, wanted = sure | high, open_ & ~bits, wanted - n
            if not wanted:
                break
        chosen = np.concatenate([self._places(sure), self._places(open_)[:wanted]])  # equal scores: smaller ids first
        scores = np.full(len(chosen), constant, np.int64)
        for power, bits in enumerate(slices):
            scores += (bits[chosen >> 6] >> (chosen & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << power
        return self.ids[chosen], scores

    @staticmethod
    def _places(bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(bits)
        return words[row] * 64 + bit


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, itself left out.

    Components are quantised to floor(``scale`` * x). ``queries`` has the same columns as
    ``vectors``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query has fewer rows if there are fewer others. Unusable vectors
    and repeated keys are treated as ``usable_vectors`` says.

    All queries meet all rows, in blocks: each task gets one block of both.
    """
    whole = lambda rows: rows.withColumn("vec", F.transform("vec", lambda x: F.floor(x * scale)))
    rows, length = usable_vectors(vectors, key, vector)
    asked, _ = usable_vectors(queries, key, vector)
    asked = asked.where(F.size("vec") == length)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    parts = max(1, -(-asked.count() // BLOCK_QUERIES))
    block, part = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = whole(rows).select("id", "vec", block.alias("block"), every(parts).alias("part"))
    right = whole(asked).select("id", "vec", every(blocks).alias("block"), part.alias("part"))

    def meet(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asked.num_rows:
            sliced = SlicedBlock(own["id"].to_numpy(), matrix(own["vec"], length))
            for query, vec in zip(asked["id"].to_pylist(), matrix(asked["vec"], length)):
                ids, scores = sliced.best(vec, query, k)
                found.append((np.full(len(ids), query), ids, scores))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ()))]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(meet, "query_id long, vec_id long, score long")
    return best_matches(found, k)
