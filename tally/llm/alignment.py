"""Align the tokens of two tokenizers, and weigh their links by how common they are.

The bytes that tokens cover end somewhere in the text. Where ends of both tokenizers fall
together, they cut the two token lists into groups; tokens of a group whose bytes overlap
are linked. A link is weighed by the number of documents that have its pair of ids.

Neither tokenizer joins a character and a blank after it into one token. Texts are therefore
handled as stretches between single blanks, and each distinct stretch is encoded and aligned once.
"""

from __future__ import annotations

import gc
import os
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from tally.llm.bpe import byte_symbols
from tally.llm.textbatch import in_small_batches
from tally.operators.layout import spread
from tally.sources.store import output_folder, save

BROADCAST_PAIRS = 2_000_000
"""Weights of the most common pairs, up to this number, go to all executors; rarer ones are joined."""
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level vocabularies split a text before merging."""
_TOGETHER = 500
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
_BORDER = re.compile(r"(?<=\S) (?=\S)")
_PIECE = 1 << 21
_OUTPUT_BYTES = 1 << 24


def token_groups(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> Iterator[tuple[list[int], list[int]]]:
    """The ids of both sides between places where both have a token's end.

    ``sizes_a`` and ``sizes_b`` give the number of bytes of every id.
    """
    ends_a = {end: i for i, end in enumerate(accumulate([sizes_a[x] for x in a]), 1)}
    ends_b = {end: i for i, end in enumerate(accumulate([sizes_b[x] for x in b]), 1)}
    i = j = 0
    for end in [end for end in ends_a if end in ends_b]:  # common ends, in ascending order like all ends
        yield a[i:ends_a[end]], b[j:ends_b[end]]
        i, j = ends_a[end], ends_b[end]


def group_links(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> Iterator[tuple[int, int]]:
    """The pairs of ids in a group whose bytes overlap, one for each pair of occurrences."""
    i = j = 0
    end_a, end_b = sizes_a[a[0]], sizes_b[b[0]]
    while True:
        yield a[i], b[j]
        if end_a == end_b:  # both sides end together only at the end of the group
            return
        if end_a < end_b:
            i += 1
            end_a += sizes_a[a[i]]
        else:
            j += 1
            end_b += sizes_b[b[j]]


class PairedTokenizers:
    """Both tokenizers and what they make of the stretches met so far.

    ``known`` numbers the stretches; for each there is a row of ``numbers`` (tokens of both
    sides, groups, links), the groups as text, and the links as 64-bit pairs of ids. A stretch
    whose tokens don't spell it has -1 in its first number.
    """

    #: Characters of the stretches that are remembered.
    remembered = 2_500_000

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.a = tokenizers.Tokenizer.from_str(byte_vocabulary.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        self.bytes_a = [bytes(byte.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        piece = self.b.id_to_piece
        self.bytes_b = [bytes([int(piece(i)[3:-1], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        # The same vocabulary in a faster library, for letters that all versions of Unicode know.
        special = {*self.a.get_added_tokens_decoder()}
        ranks = {spelled: i for i, spelled in enumerate(self.bytes_a) if i not in special}
        self._fast_a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._names = [*map(str, range(max(len(self.bytes_a), len(self.bytes_b))))]
        self.sizes_a, self.sizes_b = [*map(len, self.bytes_a)], [*map(len, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.numbers = np.zeros((1024, 4), np.int64)
        self.groups: list[str] = []
        self.links: list[tuple[int, ...]] = []
        self._held = 0

    @property
    def full(self) -> bool:
        """Whether it is time to ``forget``, which ends what the numbers given so far mean."""
        return self._held > self.remembered

    def pack(self, read: list[tuple[int, list[int]]]) -> tuple:
        """What was read, as (row, numbers of stretches), with all there is to know about those stretches."""
        numbers = np.fromiter((x for _, part in read for x in part), np.int64)
        own, numbers = np.unique(numbers, return_inverse=True)
        links = [self.links[i] for i in own]
        return ([row for row, _ in read], [len(part) for _, part in read], numbers.astype(np.uint32), self.numbers[own],
                "\n".join([self.groups[i] for i in own]), np.fromiter((x for some in links for x in some), np.int64))

    def _learn(self, stretches: list[str]) -> None:
        far = [bool(_BEYOND_LATIN.search(x)) for x in stretches]
        for wanted in (False, True):
            some = [x for x, is_far in zip(stretches, far) if is_far == wanted]
            for begin in range(0, len(some), _TOGETHER):
                self._learn_together(some[begin:begin + _TOGETHER], wanted)

    def _learn_together(self, stretches: list[str], far: bool) -> None:
        """Encode and align stretches as one text. If its tokens don't spell it, look for the culprits."""
        text = " ".join(stretches)
        a = self.a.encode(f" {text}", add_special_tokens=False).ids if far else self._fast_a.encode_ordinary(f" {text}")
        b = self.b.encode(text)
        spelled = f" {text}".encode()
        if b"".join([self.bytes_a[x] for x in a]) != spelled or b"".join([self.bytes_b[x] for x in b]) != spelled:
            if len(stretches) > 1:
                middle = len(stretches) // 2
                self._learn_together(stretches[:middle], far)
                self._learn_together(stretches[middle:], far)
            else:
                self._remember(text, (-1, -1, -1, -1), "", ())
            return
        groups = token_groups(a, b, self.sizes_a, self.sizes_b)
        sizes_a, sizes_b, names = self.sizes_a, self.sizes_b, self._names
        for stretch in stretches:
            left, n_a, n_b, texts, links = 1 + len(stretch.encode()), 0, 0, [], []
            while left:
                one, other = next(groups)
                n_a += len(one)
                n_b += len(other)
                if len(one) == len(other) == 1:
                    x, y = one[0], other[0]
                    left -= sizes_a[x]
                    texts.append(names[x] + "|" + names[y])
                    links.append(x << 32 | y)
                    continue
                left -= sum([sizes_a[x] for x in one])
                texts.append(f"{','.join([names[x] for x in one])}|{','.join([names[y] for y in other])}")
                links += [x << 32 | y for x, y in group_links(one, other, sizes_a, sizes_b)]
            self._remember(stretch, (n_a, n_b, len(texts), len(links)), ";".join(texts), tuple(links))

    def _remember(self, stretch: str, numbers: tuple[int, ...], groups: str, links: tuple[int, ...]) -> None:
        number = self.known[stretch] = len(self.groups)
        if number == len(self.numbers):
            self.numbers = np.concatenate([self.numbers, np.zeros_like(self.numbers)])
        self.numbers[number] = numbers
        self.groups.append(groups)
        self.links.append(links)
        self._held += len(stretch)

    def read(self, text: str) -> Iterator[list[int]]:
        """Numbers of a text's stretches, in parts of bounded length. Between parts, the caller may ``forget``."""
        begin = 0
        while begin < len(text):
            border = _BORDER.search(text, begin + _PIECE) if len(text) - begin > _PIECE else None
            end = border.start() if border else len(text)
            stretches = _BORDER.split(text[begin:end])
            new = [*{x for x in stretches if x not in self.known}]
            if new:
                self._learn(new)
            yield [*map(self.known.__getitem__, stretches)]
            begin = end + 1


@lru_cache(maxsize=1)
def load(byte_vocabulary: bytes, piece_model: bytes) -> PairedTokenizers:
    """The two tokenizers; one pair per Python worker.

    Aligning makes many short lists but no cycles, so the garbage collector may run less often.
    """
    coder = PairedTokenizers(byte_vocabulary, piece_model)
    gc.freeze()
    gc.set_threshold(200_000, 50, 1000)
    return coder


def _encode(texts: list[str | None], coder: PairedTokenizers) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """All texts packed, and how many of them have each linked pair."""
    packed, read, found = [], [], []
    for row, text in enumerate(texts):
        pairs, spelled = set(), True
        for part in coder.read(text or ""):
            own = set(part)
            spelled = spelled and coder.numbers[[*own], 0].min() >= 0
            pairs.update(*[coder.links[i] for i in own])
            read.append((row, part))
            if coder.full:
                packed.append(coder.pack(read))
                read = []
                coder.forget()
        if spelled:
            found.append(np.fromiter(pairs, np.int64, len(pairs)))
    if read:
        packed.append(coder.pack(read))
    return packed, *np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)


def encode_texts(texts: DataFrame, models: Broadcast) -> DataFrame:
    """Batches of (``key``, ``text``), encoded and aligned: ``keys``, ``data``, and the counts of linked pairs."""
    key = texts.schema["key"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(*models.value)
        for batch in batches:
            packed, pairs, n = _encode(batch.column(1).to_pylist(), coder)
            keys = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([keys, *[pa.array([x], pa.binary()) for x in (zstandard.compress(pickle.dumps(packed, 5), 1), pairs.tobytes(), n.astype(np.int64).tobytes())]],
                                             names=["keys", "data", "pairs", "n"])

    schema = StructType([StructField("keys", ArrayType(key)), *[StructField(name, BinaryType()) for name in ("data", "pairs", "n")]])
    return texts.mapInArrow(run, schema)


def pair_counts(encoded: DataFrame) -> DataFrame:
    """How many rows have each linked pair: (``pair``, ``n``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, n in zip(*[column.to_pylist() for column in batch.columns]):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in (pairs, n)], names=["pair", "n"])

    return encoded.select("pairs", "n").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


class _Weights:
    """Weights of the most common pairs and the highest weight of every first id."""

    def __init__(self, pairs: np.ndarray, weights: np.ndarray, best: np.ndarray) -> None:
        order = np.argsort(pairs)
        self.pairs, self.weights, self.best = pairs[order], weights[order], best

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The weight of each pair, 0 for those that aren't among the most common ones."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.weights[at], 0)


class _Aligned:
    """One text's (tokens of both sides, groups, links, best links, sum of weights), groups, and pairs without a weight."""

    def __init__(self) -> None:
        self.numbers, self.groups, self.rest, self.spelled = np.zeros(6, np.int64), [], {}, True

    def result(self) -> tuple[list[int], str, dict[int, int]]:
        return (self.numbers.tolist(), ";".join(self.groups), self.rest) if self.spelled else ([0] * 6, "", {})


def _weigh_texts(n: int, packed: list[tuple], weights: _Weights) -> Iterator[tuple[list[int], str, dict[int, int]]]:
    """The aligned texts of one packed batch of ``n``, in order."""
    current, at = _Aligned(), 0
    for rows, lengths, numbers, known, groups, pairs in packed:
        groups, spelled = groups.split("\n"), known[:, 0] >= 0
        ends = np.cumsum(np.maximum(known[:, 3], 0))
        weight = weights.of(pairs)
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)
        known = np.column_stack([known, total((weight > 0) & (weight == weights.best[pairs >> 32])), total(weight)])
        rare = total(weight == 0)
        begin = 0
        for row, length in zip(rows, lengths):
            while at < row:
                yield current.result()
                current, at = _Aligned(), at + 1
            own = numbers[begin:begin + length]
            begin += length
            current.spelled &= bool(spelled[own].all())
            current.numbers += known[own].sum(axis=0)
            current.groups.append(";".join([groups[i] for i in own.tolist()]))
            for i in own[rare[own] > 0].tolist():
                some = slice(ends[i - 1] if i else 0, ends[i])
                for pair in pairs[some][weight[some] == 0].tolist():
                    current.rest[pair] = current.rest.get(pair, 0) + 1
    while at < n:
        yield current.result()
        current, at = _Aligned(), at + 1


@in_small_batches
def align(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, key: str = "doc_id", text: str = "text",
          broadcast_pairs: int = BROADCAST_PAIRS, work_dir: str | None = None) -> DataFrame:
    """The aligned tokens of every document.

    Columns: key, ``n_a`` and ``n_b`` (tokens of the byte-level vocabulary and of the piece
    model), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most common one of
    its first id, ties included), ``count_sum`` (documents that have the pair, summed over
    links) and ``groups`` (the ids of both sides, as in ``a1,a2|b1;a3|b2,b3``).

    Both tokenizers see the text after a blank. Null and empty texts, and those that the
    tokens of one side don't spell exactly, have zeros and an empty ``groups``. Repeated rows
    each count. Other columns are left out, so their names don't matter.
    """
    spark = docs.sparkSession
    folder = output_folder(spark, "alignment", work_dir)
    source = spread(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    models = spark.sparkContext.broadcast((byte_vocabulary, piece_model))
    encoded = save(encode_texts(source, models), folder, "encoded")
    counts = save(pair_counts(encoded), folder, "pairs")
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("best"))
    highest = best.toPandas()  # at most a row for each id of the vocabulary
    most = np.zeros(1 + int(highest["a"].max()) if len(highest) else 1, np.int64)
    most[highest["a"].to_numpy(np.int64)] = highest["best"].to_numpy(np.int64)
    complete = counts.count() <= broadcast_pairs
    common = (counts if complete else counts.orderBy(F.desc("n"), "pair").limit(broadcast_pairs)).toPandas()
    weights = spark.sparkContext.broadcast(_Weights(common["pair"].to_numpy(np.int64), common["n"].to_numpy(np.int64), most))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load.cache_clear()  # the tokenizers are done, and what follows needs their memory
        for batch in batches:
            for keys, data in zip(batch.column(0), batch.column(1)):
                begin, held, rows = 0, 0, []
                for end, aligned in enumerate(_weigh_texts(len(keys), pickle.loads(zstandard.decompress(data.as_py())), weights.value), 1):
                    rows.append(aligned)
                    held += len(aligned[1])
                    if held > _OUTPUT_BYTES or end == len(keys):
                        numbers, groups, rest = zip(*rows)
                        columns = [pa.array(x, pa.int64()) for x in zip(*numbers)]
                        left = pa.array([[*x.items()] for x in rest], pa.map_(pa.int64(), pa.int64()))
                        yield pa.RecordBatch.from_arrays([keys.values.slice(begin, end - begin), *columns, pa.array(groups), left], names=["key", *names, "groups", "rest"])
                        begin, held, rows = end, 0, []

    kind = source.schema["key"].dataType.simpleString()
    aligned = encoded.select("keys", "data").mapInArrow(run, f"key {kind}, {', '.join(f'{name} long' for name in names)}, groups string, rest map<long, long>")
    if not complete:
        aligned = _add_rare(save(aligned.withColumn("row", F.monotonically_increasing_id()), folder, "aligned"), counts, best)
    return aligned.select(F.col("key").alias(key), *names, "groups")


def _add_rare(aligned: DataFrame, counts: DataFrame, best: DataFrame) -> DataFrame:
    """``aligned`` with the weights of the pairs in ``rest`` counted in."""
    rest = aligned.select("row", F.explode("rest").alias("pair", "times")).join(counts, "pair")
    rest = rest.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))  # bounded by the vocabulary
    more = rest.groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum"))
    both = aligned.join(more, "row", "left")
    return (both.withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))))
