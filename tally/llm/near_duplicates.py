"""Groups of near-duplicate documents by consistent weighted sampling.

A document is its multiset of five-word shingles, weighted by TF-IDF. Improved consistent
weighted sampling draws shingles so that two documents draw the same one with a
probability equal to their weighted Jaccard similarity. Bands of samples put similar
documents into common buckets; each bucket member is paired with the most typical member
and a random one, so pairs grow linearly with the bucket; weighted Jaccard similarity verifies them.

Members of a bucket that this neither compares nor links, such as texts from one template,
are then compared with each other in blocks of bounded size, first by an upper bound of their
similarity. Texts that are linked to the same one need no comparison.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from tally.llm.textbatch import in_small_batches, mix, shingle_hashes, word_hashes
from tally.operators.components import components
from tally.operators.layout import spread
from tally.sources.store import output_folder, save

SHINGLE_WORDS = 5
BANDS, SAMPLES_PER_BAND = 12, 3
BLOCK_TEXTS = 2000
"""Texts of one bucket that a task compares with as many others."""
BUCKETS = 1 << 18
"""Document frequencies are counted per hash bucket, which bounds their table at any corpus size."""


def text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, how often each occurs in its text, and bounds per text.

    A text of one to four words has one shingle, made of all its words.
    """
    words, bounds = word_hashes(column)
    shingles, counts, sizes = [], [], [0]
    every = shingle_hashes(words, SHINGLE_WORDS)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = end - begin
        own = every[begin:end - SHINGLE_WORDS + 1] if n >= SHINGLE_WORDS else shingle_hashes(words[begin:end], n) if n else every[:0]
        found, times = np.unique(own, return_counts=True)
        shingles.append(found)
        counts.append(times)
        sizes.append(len(found))
    if len(sizes) == 1:
        return every[:0], np.zeros(0, np.int64), np.zeros(1, np.int64)
    return np.concatenate(shingles), np.concatenate(counts), np.cumsum(sizes)


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weights per hash bucket of shingles, from document frequencies over all documents.

    The square root of the inverse document frequency keeps common passages from deciding,
    yet lets a document's every part count.
    """
    source = spread(docs.select(F.col(text).alias("text")))

    def count(batches):
        seen, n = np.zeros(BUCKETS, np.int64), 0
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                part = whole.column(0).slice(begin, 1000)
                seen += np.bincount((text_shingles(part)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                n += len(part)
        used = np.flatnonzero(seen)
        for begin in range(0, len(used), 50_000):
            chosen = used[begin:begin + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(chosen.astype(np.int32)), pa.array(seen[chosen])], names=["bucket", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([n], pa.int64())], names=["bucket", "n"])

    counted = source.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = int(counted.loc[counted["bucket"] < 0, "n"].sum())
    counted = counted[counted["bucket"] >= 0]
    frequency = np.zeros(BUCKETS)
    frequency[counted["bucket"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return np.sqrt(1 + np.log((1 + total) / (1 + np.minimum(frequency, total)))).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution: coarse ones, their inverses, and fine ones."""
    x = np.concatenate([[0], np.geomspace(1e-6, 40, 200_000)])
    below = 1 - (1 + x) * np.exp(-x)
    at = lambda n: np.interp((np.arange(n) + 0.5) / n, below, x).astype(np.float32)
    return at(1 << 12), 1 / at(1 << 12), at(1 << 16)


def samples(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray, number: int) -> np.ndarray:
    """``number`` consistent weighted samples of each text, as 32-bit fingerprints.

    Texts without shingles get zeros.
    """
    step, inverse, last = _draws()
    logs = np.log(weights).astype(np.float32)
    out = np.full((len(bounds) - 1, number), np.iinfo(np.uint64).max, np.uint64)
    block = 1 << 13
    for begin in range(0, len(shingles), block):
        own, log = shingles[begin:begin + block], logs[begin:begin + block]
        first = int(np.searchsorted(bounds, begin, side="right")) - 1
        texts = np.arange(first, int(np.searchsorted(bounds, begin + len(own), side="left")))
        texts = texts[bounds[texts + 1] > bounds[texts]]
        cuts = np.maximum(bounds[texts] - begin, 0)
        for k in range(number):
            draw = mix(own + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            which = (draw & np.uint64(0xFFF)).astype(np.int32)
            offset = (draw >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
            level = np.floor(log * inverse[which] + offset)
            value = last[(draw >> np.uint64(12) & np.uint64(0xFFFF)).astype(np.int32)] * np.exp(-step[which] * (level - offset + 1))
            name = (draw >> np.uint64(8)).astype(np.uint32) + level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
            keys = value.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | name
            out[texts, k] = np.minimum(out[texts, k], np.minimum.reduceat(keys, cuts))
    return (out & np.uint64(0xFFFFFFFF)) * (np.diff(bounds) > 0)[:, None]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of (sorted shingles, weights)."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][left], b[1][right]).sum()
    total = a[1].sum() + b[1].sum() - common
    return float(common / total) if total > 0 else 0.0


def _weigh(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return counts * idf[(shingles % np.uint64(BUCKETS)).astype(np.int64)]


def _buckets(contents: DataFrame, idf) -> DataFrame:
    """The buckets of each text, one for each band, and how ``rare`` its shingles are on average."""
    schema = StructType([StructField("content", BinaryType()), StructField("bands", ArrayType(LongType())), StructField("rare", DoubleType())])

    def run(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                shingles, counts, bounds = text_shingles(batch.column(1))
                weights = _weigh(shingles, counts, idf.value)
                drawn = samples(shingles, weights, bounds, BANDS * SAMPLES_PER_BAND)
                bands = np.zeros((len(batch), BANDS), np.uint64)
                for k in range(SAMPLES_PER_BAND):
                    bands = mix(bands * np.uint64(0xFF51AFD7ED558CCD) + drawn[:, k::SAMPLES_PER_BAND] + np.arange(BANDS, dtype=np.uint64))
                kept = np.flatnonzero(np.diff(bounds))
                offsets = np.arange(0, (len(kept) + 1) * BANDS, BANDS, dtype=np.int32)
                rare = np.add.reduceat(weights, bounds[kept]) / np.add.reduceat(counts, bounds[kept]) if len(kept) else np.zeros(0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(kept)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[kept].view(np.int64).ravel())), pa.array(rare, pa.float64())],
                    names=schema.names)

    return contents.mapInArrow(run, schema)


def _verified(pairs: DataFrame, idf, threshold: float) -> DataFrame:
    """Pairs (``a``, ``text_a``, ``b``, ``text_b``) of at least the given similarity, as (``a``, ``b``)."""
    schema = StructType([StructField("a", BinaryType()), StructField("b", BinaryType())])

    def run(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                sides = []
                for column in (batch.column("text_a"), batch.column("text_b")):
                    shingles, counts, bounds = text_shingles(column)
                    weights = _weigh(shingles, counts, idf.value)
                    sides.append([(shingles[i:j], weights[i:j]) for i, j in zip(bounds[:-1], bounds[1:])])
                kept = pa.array([similarity(a, b) >= threshold for a, b in zip(*sides)], pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column("a").filter(kept), batch.column("b").filter(kept)], names=schema.names)

    return pairs.mapInArrow(run, schema)


def possible_pairs(one: list[tuple[np.ndarray, np.ndarray]], other: list[tuple[np.ndarray, np.ndarray]], threshold: float,
                   asked: Callable[[int], np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """Places of all pairs of (sorted shingles, weights) that may have at least the given similarity.

    ``asked`` may tell which places of ``other`` matter for a place of ``one``.
    Shingles are dealt into cells. The smaller values of two texts' cells add up to at least
    the weight they have in common; only where that is enough are single shingles compared.
    """
    cells = 1 << int(np.median([len(shingles) for shingles, _ in one + other])).bit_length()
    total = [np.array([weights.sum(dtype=float) for _, weights in side]) for side in (one, other)]
    deal = lambda side: np.stack([np.bincount(shingles & (cells - 1), weights, cells) for shingles, weights in side]).astype(np.float32)
    right = deal(other)
    for i, row in enumerate(deal(one)):
        needed = threshold / (1 + threshold) * (total[0][i] + total[1]) * (1 - 1e-3)
        near = np.minimum(total[0][i], total[1]) >= needed
        near = np.flatnonzero(near & asked(i) if asked else near)
        for j in near[np.minimum(right[near], row).sum(axis=1) >= needed[near]].tolist():
            _, a, b = np.intersect1d(one[i][0], other[j][0], assume_unique=True, return_indices=True)
            if np.minimum(one[i][1][a], other[j][1][b]).sum(dtype=float) >= needed[j]:
                yield i, j


def compact(shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles and weights in fewer bits. Shingles that then look the same count as one."""
    short, at = np.unique((shingles >> np.uint64(32)).astype(np.uint32), return_inverse=True)
    return short, np.bincount(at, weights, len(short)).astype(np.float32)


def _compacted(texts: DataFrame, idf) -> DataFrame:
    """(``content``, ``shingles``, ``weights``) from (``content``, ``text``)."""
    schema = StructType([StructField(name, BinaryType()) for name in ("content", "shingles", "weights")])

    def run(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch = whole.slice(begin, 200)
                shingles, counts, bounds = text_shingles(batch.column(1))
                weights = _weigh(shingles, counts, idf.value)
                short = [compact(shingles[i:j], weights[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
                columns = [pa.array([x.tobytes() for x in side], pa.binary()) for side in zip(*short)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return texts.mapInArrow(run, schema)


def _unlinked_pairs(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) of texts that share a bucket, have different roots and may be similar.

    ``members`` has ``bucket``, ``content``, ``root`` and ``rare``; ``texts`` comes from
    ``_compacted`` and has their ``bands``. In each bucket, the texts linked to its most typical one need no comparison
    among themselves. All others are compared with them and with each other, in blocks of
    bounded size. A pair is compared in the first bucket that both texts share.
    """
    main = members.groupBy("bucket").agg(F.min_by("root", F.struct("rare", "content")).alias("main"))
    known = members.join(main, "bucket").withColumn("apart", F.col("root") != F.col("main"))
    blocks = known.groupBy("bucket").agg(*[F.ceil(F.count_if(side) / BLOCK_TEXTS).cast("int").alias(name) for side, name in ((F.col("apart"), "some"), (~F.col("apart"), "rest"))])
    # Block (i, j) compares the i-th part of the others with their j-th one; (i, -j) with the j-th part of the linked ones.
    placed = known.join(blocks, "bucket").withColumn("at", F.pmod(F.xxhash64("content"), F.when(F.col("apart"), F.col("some")).otherwise(F.col("rest"))).cast("int"))
    pair = lambda i, j: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))
    others = F.transform(F.sequence(F.lit(0), F.col("some") - 1), lambda x: pair(F.least("at", x), F.greatest("at", x)))
    linked = F.transform(F.sequence(F.lit(1), F.col("rest")), lambda x: pair(F.col("at"), -x))
    where = F.when(F.col("apart"), F.concat(others, linked)).otherwise(F.transform(F.sequence(F.lit(0), F.col("some") - 1), lambda x: pair(x, -F.col("at") - 1)))
    dealt = placed.select("bucket", "content", "root", "apart", "at", F.explode(where).alias("block")).join(texts, "content")

    def compare(table: pa.Table) -> pa.Table:
        i, j = table["block"][0].as_py().values()
        apart, at = table["apart"].to_numpy(), table["at"].to_numpy()
        names, roots, shingles, weights = (table[name].to_pylist() for name in ("content", "root", "shingles", "weights"))
        text = lambda x: (np.frombuffer(shingles[x], np.uint32), np.frombuffer(weights[x], np.float32))
        sides = [np.flatnonzero(apart & (at == i)), np.flatnonzero(apart & (at == j) if j >= 0 else ~apart)]
        bands = np.array(table["bands"].to_pylist())
        own, kin = bands == table["bucket"][0].as_py(), np.unique(roots, return_inverse=True)[1]
        left, right = sides

        def asked(x: int) -> np.ndarray:
            shared = bands[right] == bands[left[x]]
            return own[left[x]][shared.argmax(axis=1)] & (kin[right] != kin[left[x]])

        found = possible_pairs(*[[text(x) for x in side] for side in sides], threshold, asked) if len(left) and len(right) else ()
        pairs = {tuple(sorted((names[left[x]], names[right[y]]))) for x, y in found}
        return pa.table({side: pa.array(values, pa.binary()) for side, values in zip("ab", zip(*pairs) if pairs else ([], []))})

    return dealt.groupBy("bucket", "block").applyInArrow(compare, "a binary, b binary").distinct()


@in_small_batches
def classes(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
            work_dir: str | None = None) -> DataFrame:
    """Every distinct text and the class it belongs to.

    Columns: ``content`` (digest of the text), ``id`` and ``n`` (its smallest key and its
    number of rows), ``class_id`` and ``class_content`` (the class's smallest key and that
    row's text). Texts are linked from a weighted Jaccard similarity of ``threshold`` on;
    classes are connected components.
    """
    spark = docs.sparkSession
    folder = output_folder(spark, "near-duplicates", work_dir)
    source = spread(docs.select(F.col(key).alias("id"), F.col(text).alias("text")))
    idf = spark.sparkContext.broadcast(rarity(source))
    known = source.where("text is not null").withColumn("content", digest("text"))
    first = save(known.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("n")), folder, "contents")
    bands = save(_buckets(known.select("content", "text"), idf), folder, "bands")
    banded = bands.select("content", "rare", F.explode("bands").alias("bucket")).distinct()
    # Each member meets two others. One has the most common shingles: copies of one original that
    # differ in their own ways are all more similar to it than to each other. The other is picked at random.
    typical, chance = F.struct("rare", "content"), F.struct(F.xxhash64("content", "bucket").alias("h"), "content")
    ends = banded.groupBy("bucket").agg(F.min(typical).alias("low"), F.max(chance).alias("high"), F.min("content").alias("one"), F.max("content").alias("other")).where("one <> other")
    partners = banded.join(ends, "bucket").select(F.col("content").alias("a"), F.explode(F.array("low.content", "high.content")).alias("b"))
    pair = F.array_sort(F.array("a", "b"))
    pairs = save(partners.where("a <> b").select(pair[0].alias("a"), pair[1].alias("b")).distinct(), folder, "pairs")

    # One row for each text that a pair needs.
    needed = first.join(pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct(), "content").select("content", "id")
    same = (known["content"] == needed["content"]) & known["id"].eqNullSafe(needed["id"])
    texts = save(known.join(needed, same, "left_semi").dropDuplicates(["content"]).select("content", "text"), folder, "texts")
    side = lambda name: texts.select(F.col("content").alias(name), F.col("text").alias(f"text_{name}"))
    verified = lambda some: _verified(some.join(side("a"), "a").join(side("b"), "b"), idf, threshold)
    links = save(verified(pairs), folder, "links")
    roots = components(links, folder).withColumnRenamed("node", "content")

    # Bucket members that were not compared with each other and are not linked through others.
    rooted = (banded.join(ends, "bucket").where("content <> low.content and content <> high.content").select("bucket", "content", "rare")
              .join(roots, "content", "left").withColumn("root", F.coalesce("root", "content")))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").select("bucket")
    unmet = save(rooted.join(mixed, "bucket"), folder, "unmet")
    compacted = save(_compacted(spread(texts.join(unmet.select("content").distinct(), "content").select("content", "text")), idf), folder, "shingles")
    compacted = compacted.join(bands.select("content", "bands").dropDuplicates(["content"]), "content")
    more = save(verified(save(_unlinked_pairs(unmet, compacted, threshold).join(pairs, ["a", "b"], "left_anti"), folder, "more-pairs")), folder, "more-links")

    members = first.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    if not more.isEmpty():
        root = lambda name: members.select(F.col("content").alias(name), F.col("root").alias(f"root_{name}"))
        joined = more.join(root("a"), "a").join(root("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        merged = components(joined, os.path.join(folder, "merged")).select(F.col("node").alias("root"), F.col("root").alias("merged"))
        members = members.join(merged, "root", "left").withColumn("root", F.coalesce("merged", "root")).drop("merged")

    best = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "content")).alias("best"))
    return members.join(best, "root").select("content", "id", "n", F.col("best.id").alias("class_id"), F.col("best.content").alias("class_content"))


def digest(text: str) -> Column:
    """What stands for a text in joins."""
    return F.unhex(F.md5(F.col(text)))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
                    work_dir: str | None = None) -> DataFrame:
    """``docs`` with ``class_id``, the smallest key among a document's exact and near copies.

    Repeated rows fall into one class. A null text is a class of its own, named by its
    key; empty and wordless texts match equal texts only. A column named ``class_id`` is
    replaced.
    """
    found = classes(docs, threshold, key, text, work_dir).select(F.col("content").alias("_content"), F.col("class_id").alias("_class"))
    return (docs.drop("class_id").withColumn("_content", digest(text)).join(found, "_content", "left")
            .withColumn("class_id", F.when(F.col(text).isNull(), F.col(key)).otherwise(F.col("_class"))).drop("_content", "_class"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
                         work_dir: str | None = None) -> DataFrame:
    """``docs`` with one row of each class of copies, the one with the smallest key.

    Rows with a null text stay.
    """
    kept = classes(docs, threshold, key, text, work_dir).where("content = class_content").select(
        F.col("content").alias("_content"), F.col("id").alias("_id"), "n")
    rows = docs.withColumn("_content", digest(text))
    pick = lambda some: rows.join(some.withColumnRenamed("_content", "_c"), (F.col("_content") == F.col("_c")) & F.col(key).eqNullSafe(F.col("_id")), "left_semi")
    # Only a text that several rows hold can come with the same key twice.
    once, repeated = pick(kept.where("n = 1")), pick(kept.where("n > 1")).dropDuplicates(["_content"])
    return once.union(repeated).drop("_content").union(docs.where(F.col(text).isNull()))
