"""Approximate nearest neighbours with an inverted multi-index.

The two halves of every vector are quantised separately; a pair of centroids names a cell.
A query scores the centroids of each half and visits cells by falling summed score, taken
from a heap, until they hold the wanted share of all vectors. The visited cells'
vectors are ranked again by their exact inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.vectors import best_matches, matrix, usable_vectors

CENTROIDS = 16
"""Centroids for each half of the vectors."""
SAMPLE = 20_000
"""Vectors that the centroids are fitted to, at most about."""
LIST_ROWS, QUERY_ROWS = 4096, 512
"""Vectors and queries that one task compares at once."""


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The closest centroid of each row."""
    return (x @ centroids.T - 0.5 * (centroids ** 2).sum(axis=1)).argmax(axis=1)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """``k``-means centroids, or one for each row if there are fewer."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)] if len(x) else np.zeros((1, x.shape[1]))
    for _ in range(rounds if len(x) else 0):
        own = nearest_centroid(x, centroids)
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.stack([np.bincount(own, column, len(centroids)) for column in x.T], axis=1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which cells (i, j) hold the ``wanted`` number of vectors by falling ``first[i] + second[j]``."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    chosen, seen, held = np.zeros(sizes.shape, bool), {(0, 0)}, 0
    heap = [(-first[rows[0]] - second[columns[0]], 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = rows[i], columns[j]
        chosen[cell] = sizes[cell] > 0
        held += sizes[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(rows) and y < len(columns) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-first[rows[x]] - second[columns[y]], x, y))
    return chosen


def _top(scores: np.ndarray, ids: list[list[int]], own: int, k: int) -> tuple[list[int], list[float]]:
    """The ``k`` best ids of one query; equal vectors share a place in ``scores``."""
    known = np.flatnonzero(scores > -np.inf)
    if len(known) > k + 1:
        least = np.partition(scores[known], len(known) - k - 1)[len(known) - k - 1]  # one more, for the query itself
        known = known[scores[known] >= least]
    pairs = sorted((-scores[i], x) for i in known.tolist() for x in ids[i] if x != own)[:k]
    return [x for _, x in pairs], [-s for s, _ in pairs]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.7, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest inner product for each query, itself left out.

    Every vector is indexed; ``share`` is the part of the distinct vectors that a query
    compares, the trade between work and recall, but never fewer than ``k`` others. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact inner product; ties go to the smaller id. Zero and
    other unusable vectors take no part, see ``usable_vectors``.

    Equal vectors are indexed once, with their ``k`` + 1 smallest ids: no others can be
    among the best.
    """
    spark = vectors.sparkSession
    rows, length = usable_vectors(vectors, key, vector, zeros=False)
    asked, _ = usable_vectors(queries, key, vector, zeros=False)
    asked = asked.where(F.size("vec") == length)
    copies = Window.partitionBy("vec").orderBy("id")
    distinct = rows.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).groupBy("vec").agg(F.collect_list("id").alias("ids"))

    half = length // 2
    limit = max(1, -(-rows.count() // SAMPLE))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(limit)) == 0).orderBy("id").toArrow()
    x = matrix(sample["vec"], length)
    books = spark.sparkContext.broadcast((fit_centroids(x[:, :half], CENTROIDS), fit_centroids(x[:, half:], CENTROIDS)))

    def place(batches):
        for batch in batches:
            x = matrix(batch.column(0), length)
            cells = [pa.array(nearest_centroid(part, book).astype(np.int32)) for part, book in zip((x[:, :half], x[:, half:]), books.value)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cells], names=["vec", "ids", "i", "j"])

    index = distinct.mapInArrow(place, "vec array<double>, ids array<long>, i int, j int")
    sizes = np.zeros([len(book) for book in books.value], np.int64)
    for row in index.groupBy("i", "j").count().collect():  # one row for each cell, CENTROIDS squared at most
        sizes[row["i"], row["j"]] = row["count"]
    lists = [max(1, -(-int(n) // LIST_ROWS)) for n in sizes.sum(axis=1)]
    parts = max(1, -(-asked.count() // QUERY_ROWS))

    def probe(batches):
        for batch in batches:
            x = matrix(batch.column("vec"), length)
            scores = [part @ book.T for part, book in zip((x[:, :half], x[:, half:]), books.value)]
            out = []
            for row, (first, second) in enumerate(zip(*scores)):
                chosen = visit(first, second, sizes, max(share * sizes.sum(), k + 1))  # one more, for the query itself
                out += [(row, i, piece, np.flatnonzero(chosen[i]).tolist()) for i in np.flatnonzero(chosen.any(axis=1)).tolist() for piece in range(lists[i])]
            row, i, piece, cells = zip(*out) if out else ((), (), (), ())
            take = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*take.columns, pa.array(i, pa.int32()), pa.array(piece, pa.int32()), pa.array(cells, pa.list_(pa.int32()))],
                                             names=["id", "vec", "part", "i", "piece", "cells"])

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    probes = asked.select("id", "vec", part.alias("part")).mapInArrow(probe, "id long, vec array<double>, part int, i int, piece int, cells array<int>")
    pieces = F.element_at(F.array(*map(F.lit, lists)), F.col("i") + 1)
    listed = index.select("vec", "ids", "i", "j", F.pmod(F.xxhash64("vec"), pieces).cast("int").alias("piece"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def rerank(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asked.num_rows:
            vecs, ids, cell = matrix(own["vec"], length), own["ids"].to_pylist(), own["j"].to_numpy()
            x, names, cells = matrix(asked["vec"], length), asked["id"].to_pylist(), asked["cells"].to_pylist()
            visits = np.zeros((len(x), sizes.shape[1]), bool)
            for row, own_cells in enumerate(cells):
                visits[row, own_cells] = True
            scores = np.full((len(x), len(vecs)), -np.inf)
            for j in np.unique(cell):
                who, what = np.flatnonzero(visits[:, j]), np.flatnonzero(cell == j)
                scores[np.ix_(who, what)] = x[who] @ vecs[what].T
            for row, query in enumerate(names):
                best, score = _top(scores[row], ids, query, k)
                found += zip([query] * len(best), best, score)
        query, best, score = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(query, pa.int64()), pa.array(best, pa.int64()), pa.array(score, pa.float64())], names=["query_id", "vec_id", "score"])

    keys = ("i", "piece", "part")
    found = listed.groupBy(*keys).cogroup(probes.groupBy(*keys)).applyInArrow(rerank, "query_id long, vec_id long, score double")
    return best_matches(found, k)
