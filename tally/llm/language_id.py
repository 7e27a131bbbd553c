"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams (one to three letters, words
padded by a blank) in order. A document's own most frequent n-grams are compared with each
profile: every n-gram adds the distance between its two places, or the profile's length
if it is missing there. The language with the smallest sum wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tally.llm.textbatch import append_columns, in_small_batches
from tally.operators.layout import spread

PROFILE = 400
"""N-grams in a profile."""
UNKNOWN = "und"
BLANK = 63
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """A symbol from 1 to 62 for the lower case of every letter, ``BLANK`` for other characters.

    a-z have symbols of their own; other letters share the remaining ones by code point.
    """
    table = np.full(0x110000, BLANK, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % 36
    return table


def grams(text: str) -> np.ndarray:
    """The n-grams of a text as integers below 2**18; blanks count at the ends of three symbols only."""
    symbols = letters()[np.frombuffer((" " + text + " ").encode("utf-32-le", "surrogatepass"), np.uint32)]
    symbols = symbols[np.concatenate([[True], (symbols[1:] != BLANK) | (symbols[:-1] != BLANK)])].astype(np.int32)
    known = symbols != BLANK
    pairs = (symbols[:-1] << 6) + symbols[1:]
    triples = (pairs[:-1] << 6) + symbols[2:]
    return np.concatenate([symbols[known], pairs[known[:-1] & known[1:]], triples[known[1:-1]]])


def ranked(counts: np.ndarray, names: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent names, most frequent first, ties by name."""
    order = np.argsort(-counts * (1 << 18) + names, kind="stable")
    return names[order[:size]]


@dataclass
class Profiles:
    """Learned languages and the place of every n-gram in each one's profile."""

    languages: list[str]
    places: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1; ``und`` without letters."""
        found = _count(text)
        if not len(found[0]) or not self.languages:
            return UNKNOWN, 0.0
        own = ranked(found[1], found[0], PROFILE)
        distance = np.minimum(np.abs(self.places[:, own].astype(np.int64) - np.arange(len(own))), PROFILE).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (PROFILE * len(own)))


def _count(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text and their counts; long texts are counted piece by piece."""
    if not text:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    if len(text) < 20_000:
        return np.unique(grams(text), return_counts=True)
    counts, begin = np.zeros(1 << 18, np.int64), 0
    while begin < len(text):
        end = text.find(" ", begin + _PIECE)  # no word is cut
        end = len(text) if end < 0 else end
        counts += np.bincount(grams(text[begin:end]), minlength=1 << 18)
        begin = end
    names = np.flatnonzero(counts)
    return names, counts[names]


@in_small_batches
def learn_profiles(docs: DataFrame, label: str = "lang", text: str = "text") -> Profiles:
    """Profiles of all languages in ``docs``, counted over every labelled text.

    Rows with a null label or text are left out. Without any, no language is learned.
    Only the profiles reach the driver.
    """
    source = spread(docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(label).alias("language"), F.col(text).alias("text")))

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                names, counts = _count(value.as_py())
                if language not in seen:
                    seen[language] = np.zeros(1 << 18, np.int64)
                seen[language][names] += counts
        for language, counts in seen.items():
            names = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(names), pa.string()), pa.array(names.astype(np.int32)), pa.array(counts[names])], names=["language", "gram", "n"])

    totals = source.mapInArrow(count, "language string, gram int, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    best = totals.groupBy("language").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))).alias("grams"))
    rows = sorted(best.select("language", F.slice("grams", 1, PROFILE)["gram"].alias("grams")).collect())
    places = np.full((len(rows), 1 << 18), 2 * PROFILE, np.int16)
    for i, row in enumerate(rows):
        places[i, row["grams"]] = np.arange(len(row["grams"]))
    return Profiles([row["language"] for row in rows], places)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole text.

    Null, empty and letterless texts get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def compute(batch: pa.RecordBatch) -> list:
        found = [shared.value.classify(value.as_py()) for value in batch.column(text)]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())]

    return append_columns(docs, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute)
