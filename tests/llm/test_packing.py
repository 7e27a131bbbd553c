import zlib

import numpy as np

from tally.llm import packing
from tally.llm.bpe import WordBpe


def test_fullest_combination_matches_an_exhaustive_search():
    draw = np.random.default_rng(3)
    for _ in range(60):
        counts = [0, *draw.integers(0, 3, 20).tolist(), *[0] * 20]
        seed = int(draw.integers(1, 20))
        sums = {0}
        for length, n in enumerate(counts):
            for _ in range(n):
                sums |= {s + length for s in sums}
        chosen = packing.fullest(seed, counts, 40)
        assert sum(chosen) == seed + max(s for s in sums if s <= 40 - seed)
        assert all(chosen[1:].count(length) <= counts[length] for length in chosen[1:])


def test_pieces_fill_sequences_without_gaps(odd_docs, word_vocabulary):
    rows = packing.pack(packing.cut_pieces(odd_docs, word_vocabulary, end_id=0, size=64), size=64).collect()
    codec, ends = WordBpe(word_vocabulary), {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.02 * -(-sum(row["length"] for row in rows) // 64) + 1
    texts = {row["doc_id"]: row["text"] for row in odd_docs.collect()}
    for row in rows:
        ids = codec.encode([texts[row["doc_id"]]])[0] + bytes(4)
        part = ids[4 * row["start"]:4 * (row["start"] + row["length"])]
        assert len(part) == 4 * row["length"] and zlib.crc32(part) == row["ids_crc32"]


def test_no_documents_give_no_sequences(no_docs, word_vocabulary):
    assert packing.pack(packing.cut_pieces(no_docs, word_vocabulary, end_id=0)).count() == 0


def test_no_task_tokenizes_and_counts_at_once(odd_docs, word_vocabulary, monkeypatch):
    plans, save = [], packing.save
    monkeypatch.setattr(packing, "save", lambda df, *where: plans.append(df._jdf.queryExecution().executedPlan().toString()) or save(df, *where))
    packing.pack(packing.cut_pieces(odd_docs, word_vocabulary, end_id=0))
    assert plans and all(plan.count("MapInArrow") == 1 for plan in plans)
