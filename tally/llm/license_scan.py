"""Find license notices by diagonal voting.

Every run of two consecutive words of a document is joined with the same run in the
notice templates. A match at document word i and template word j votes for diagonal
i - j: words that follow a template in order share one diagonal. Inserted or missing
words move a match to a neighbouring diagonal, so neighbours are merged before the span
is verified by the share of the template that it covers.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tally.llm.textbatch import shingle_hashes, word_hashes
from tally.operators.layout import spread
from tally.operators.ordinals import BROADCAST_ROW_LIMIT

# Phrases that name a license outright, with their labels. They count only as a whole.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences of common notices, with their labels. They count when most of their words appear in order.
# Licenses whose notices differ in a word or two are told apart by their names alone.
NOTICES = {
    "this program is free software you can redistribute it and or modify it": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-2.0-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "permission to use copy modify and or distribute this software for any purpose": "isc-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "this program is distributed in the hope that it will be useful but without any warranty": "gpl-notice",
    "gnu lesser general public license": "lgpl-notice",
    "gnu affero general public license": "agpl-notice",
    "you may not use this file except in compliance with the license": "apache-2.0-notice",
    "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind": "apache-2.0-notice",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-notice",
    "may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-notice",
    "made available under the terms of the eclipse public license": "epl-notice",
    "distributed under the boost software license version 1 0": "boost-notice",
    "creative commons attribution sharealike": "cc-by-sa-notice",
}

# Frequent words: a pair made of these alone says nothing about a license.
FILLERS = frozenset("a and any are by for from in is it of or the this to under use with without you can".split())


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def template_pairs(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """(pair hash, template, label, whole, position, pairs in the template, its words) of all word pairs."""
    rows = []
    for number, (text, label, whole) in enumerate([(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()]):
        words = _words(text)
        hashes = shingle_hashes(word_hashes(pa.array([text]))[0], 2).view(np.int64).tolist()
        kept = [i for i in range(len(hashes)) if whole or not FILLERS.issuperset(words[i:i + 2])]
        rows += [(hashes[i], number, label, whole, i, len(kept), len(words)) for i in kept]
    return rows


def ordered_run(hits: list[tuple[int, int]], length: int, drift: int) -> tuple[int, int]:
    """(first word, matches) of the longest run of ``hits`` that reads like the template.

    ``hits`` are (word in the document, position in the template). Both rise along a run,
    neighbours lie at most ``drift`` diagonals apart, and the run is at most a quarter and
    ``drift`` words longer than the template's ``length``. The work is bounded by hits times positions.
    """
    longest, span = (0, 0), length + length // 4 + drift
    runs: dict[int, tuple[int, int, int]] = {}  # the last position of a run: its matches, first and last word
    for at, position in sorted(hits):
        best = (1, at)
        for before, (n, first, last) in runs.items():
            if before < position and last < at and abs(at - last - position + before) <= drift and at - first < span:
                best = max(best, (n + 1, first))
        if position not in runs or best[0] >= runs[position][0] or at - runs[position][1] >= span:
            runs[position] = (*best, at)
        longest = max(longest, best, key=lambda run: run[0])
    return longest[1], longest[0]


def _verify(drift: int):
    @F.pandas_udf("first long, covered long")
    def verify(hits: pd.Series, length: pd.Series) -> pd.DataFrame:
        found = [(None, None) if h is None else ordered_run([(x["at"], x["position"]) for x in h], n, drift) for h, n in zip(hits, length)]
        return pd.DataFrame(found, columns=["first", "covered"]).astype("Int64")
    return verify


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
         coverage: float = 0.75, drift: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the licenses it names and where.

    Columns: key, ``n_words``, and ``matches``, an array of (template label, whole, first
    word, score) ordered by place. ``whole`` marks exact phrases, which may occur many
    times. Notices match when a run of word pairs in the notice's order, on diagonals at most
    ``drift`` apart, has at least ``coverage`` of the notice's pairs; the score is that share.
    Null, empty and wordless texts have no matches; repeated rows are separate documents.
    """
    spark = docs.sparkSession
    known = template_pairs(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    templates = spark.createDataFrame(
        known, "pair long, template int, label string, whole boolean, position long, n_pairs int, length long")
    source = spread(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    schema = StructType([source.schema[0], StructField("row", LongType()), StructField("n_words", LongType()),
                         StructField("pairs", ArrayType(LongType()))])

    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for begin in range(0, whole.num_rows, 2000):
                batch = whole.slice(begin, 2000)
                words, bounds = word_hashes(batch.column(1))
                # A pair that crosses into the next document is kept out by the offsets.
                pairs = shingle_hashes(words, 2).view(np.int64)
                n_words = np.diff(bounds)
                sizes = np.maximum(n_words - 1, 0)
                inside = np.ones(len(pairs), bool)
                inside[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] <= len(pairs))] - 1] = False
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.arange(row, row + len(batch))), pa.array(n_words.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs[inside]))], names=schema.names)
                row += len(batch)

    grams = source.mapInArrow(run, schema)
    # Position -1 carries the document itself through the join, so documents without a match stay.
    every = grams.select("doc_id", "row", "n_words", F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "pairs")).alias("at", "pair"))
    hits = every.join(F.broadcast(templates) if len(known) <= BROADCAST_ROW_LIMIT else templates, "pair", "left").where("template is not null or at = 0")
    at = F.col("at") - 1
    by_diagonal = hits.groupBy("doc_id", "row", "n_words", "template", "label", "whole", "n_pairs", "length", (at - F.col("position")).alias("diagonal")).agg(
        F.collect_set("position").alias("positions"))
    # Exact phrases need all their pairs on one diagonal; notices merge neighbouring diagonals.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("whole"), 0).otherwise(drift)).cast("int")
    stretches = by_diagonal.withColumn("stretch", F.sum(F.coalesce(apart, F.lit(0))).over(order))
    hits_here = F.transform("positions", lambda p: F.struct((F.col("diagonal") + p).alias("at"), p.alias("position")))
    spans = stretches.groupBy("doc_id", "row", "n_words", "template", "label", "whole", "n_pairs", "length", "stretch").agg(
        F.min("diagonal").alias("place"), F.flatten(F.collect_list(hits_here)).alias("hits"))
    # Positions in any order are at least as many as those of a run, so few stretches need verifying.
    covered = F.size(F.array_distinct(F.col("hits.position")))
    likely = ~F.col("whole") & (covered >= F.col("n_pairs") * coverage)
    verified = spans.withColumn("covered", covered).withColumn("run", _verify(drift)(F.when(likely, F.col("hits")), "length"))
    score = F.when(F.col("whole"), F.col("covered")).otherwise(F.col("run.covered")) / F.col("n_pairs")
    found = F.when(F.col("template").isNotNull() & (score >= F.when(F.col("whole"), 1.0).otherwise(coverage)),
                   F.struct(F.when(F.col("whole"), F.col("place")).otherwise(F.col("run.first")).alias("first_word"), "label", "whole", score.alias("score")))
    return verified.groupBy("doc_id", "row", "n_words").agg(F.sort_array(F.collect_list(found)).alias("matches")).drop("row").withColumnRenamed("doc_id", key)


def summarize(scanned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, places and labels of scanned documents.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover exact phrases;
    ``labels`` adds those of notices; ``score`` is the best match's score, 0 without one.
    """
    base = F.filter("matches", lambda m: m["whole"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    places = F.transform(base, lambda m: m["first_word"])
    return scanned.select(
        key, "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))
