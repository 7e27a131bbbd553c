import random

import numpy as np
import pyarrow as pa

from tally.llm import line_dedup, minimal_hash, near_duplicates
from tally.operators import components


def test_minimal_hash_gives_every_key_a_slot_of_its_own():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64))
    shards = [minimal_hash.build_shard(keys[keys % np.uint64(4) == i])[:2] for i in range(4)]
    assert sorted(minimal_hash.ShardedIndex.join(shards).slots(keys).tolist()) == list(range(len(keys)))


def _plain(rows):
    holders = {}
    for doc, text, _ in rows:
        for line in {line.strip(" \t\n\v\f\r").lower() for line in (text or "").split("\n")}:
            if len(line) >= 40:
                holders.setdefault(line, []).append(doc)
    drop = lambda doc, line: len(h := holders.get(line.strip(" \t\n\v\f\r").lower(), [])) >= 5 and doc != max(d for d in h if d is not None)
    return sorted((str(doc), "\n".join(line for line in (text or "").split("\n") if not drop(doc, line))) for doc, text, _ in rows)


def test_shared_lines_stay_in_one_document(odd_docs, no_docs):
    expected = _plain([tuple(row) for row in odd_docs.collect()])
    for lines_at_once in (2_000_000, 1):
        kept = line_dedup.drop_shared_lines(odd_docs, lines_at_once=lines_at_once).collect()
        assert sorted((str(row["doc_id"]), row["text"] or "") for row in kept) == expected
        assert sum(row["n_dropped"] for row in kept) == 6
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_several_passes_equal_one(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    rows = [(i, "\n".join(f"line number {n} is long enough to be counted as shared" for n in range(30) if n % 5 != i % 5), "") for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = line_dedup.drop_shared_lines(frame, lines_at_once=8).collect()
    assert sorted((str(row["doc_id"]), row["text"]) for row in kept) == _plain(rows)
    assert {row["n_lines"] for row in kept} == {24}


def test_near_copies_share_a_class(spark, no_docs):
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    rows, expected = [(1000, None), (1001, ""), (1002, ""), (1003, "one two"), (1003, "one two")], {1000: 1000, 1001: 1001, 1002: 1001, 1003: 1003}
    for group in range(30):
        text = words(200)
        for copy in range(group % 4 + 1):
            changed = list(text)
            if copy:
                changed[draw.randrange(200)] = "changed"
            rows.append((group * 10 + copy, " ".join(changed)))
            expected[group * 10 + copy] = group * 10
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicates(frame).collect()} == expected
    assert sorted(row["doc_id"] for row in near_duplicates.drop_near_duplicates(frame).collect()) == sorted(set(expected.values()))
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_samples_agree_as_often_as_the_sets_overlap():
    draw = np.random.default_rng(6)
    every = np.sort(draw.integers(0, 1 << 63, 1200).astype(np.uint64))
    weights = draw.uniform(1, 8, 1200).astype(np.float32)
    a, b = (every[:1000], weights[:1000]), (every[200:], weights[200:])
    drawn = near_duplicates.samples(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), np.array([0, 1000, 2000]), 2000)
    assert abs((drawn[0] == drawn[1]).mean() - near_duplicates.similarity(a, b)) < 0.05


def test_near_copies_from_a_common_template_share_a_class(spark):
    """Made-up texts: most of a family's words are the same, and some of its texts have a near copy."""
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
    template, rows, expected = words(340), [(i, " ".join(words(8))) for i in range(10_000, 30_000)], {}
    for i in range(0, 300, 2):
        own = words(70)
        rows += [(i, " ".join(template + own)), (i + 1, " ".join(template + own[:-16] + words(16)))]
        expected |= {i: i, i + 1: i}
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicates(frame).where("doc_id < 10000").collect()}
    assert found == expected


def test_no_similar_pair_is_ruled_out():
    draw = np.random.default_rng(3)
    every, rare = np.sort(draw.integers(0, 1 << 63, 400).astype(np.uint64)), draw.uniform(1, 4, 400).astype(np.float32)
    sides = ([], [])
    for _ in range(300):
        base = draw.random(400) < draw.choice([0.3, 0.7])
        for side in sides:
            kept = base & (draw.random(400) > draw.uniform(0, 0.25))
            side.append((every[kept], rare[kept] * draw.choice([1, 1, 1, 2], kept.sum())))
    possible = set(near_duplicates.possible_pairs(*[[near_duplicates.compact(*x) for x in side] for side in sides], 0.5))
    similar = {(i, j) for i, a in enumerate(sides[0]) for j, b in enumerate(sides[1]) if near_duplicates.similarity(a, b) >= 0.5}
    assert len(similar) > 50 and similar <= possible and len(possible - similar) < 10


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    """Made-up families around the threshold: with and without their original, with two to five words changed."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    monkeypatch.setattr(components, "HUB_EDGES", 5)
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    texts = [" ".join(words(120)) for _ in range(300)]
    for changes in (1, 2, 3, 3, 5):
        base = words(150)
        for copy in range(40):
            own = list(base)
            for at in draw.sample(range(150), changes if copy else changes % 2):
                own[at] = words(1)[0]
            texts.append(" ".join(own))
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    idf = near_duplicates.rarity(frame)
    shingles, counts, bounds = near_duplicates.text_shingles(pa.array(texts))
    weights = counts * idf[(shingles % np.uint64(near_duplicates.BUCKETS)).astype(np.int64)]
    sets = [(shingles[i:j], weights[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
    root = [*range(len(texts))]
    for i in range(300, len(texts)):
        for j in range(300, i):
            if root[i] != root[j] and near_duplicates.similarity(sets[i], sets[j]) >= 0.8:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if x == old else x for x in root]
    found = near_duplicates.near_duplicates(frame).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == dict(enumerate(root))
    assert 5 < len(set(root[300:])) < 150
