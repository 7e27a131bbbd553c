import re
from collections import defaultdict

import pytest

from tally.llm import mixing


def deal(sizes, share=1.5, weights=(5, 2, 1), most=2):
    """Targets by dealing what is over again and again."""
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        each = left / sum(weight[x] for x in free)
        over = {x for x in free if each * weight[x] > most * sizes[x]}
        if not over:
            return target | {x: each * weight[x] for x in free}
        target |= {x: most * sizes[x] for x in over}
        left -= sum(most * sizes[x] for x in over)
        free -= over
    return target


@pytest.mark.parametrize("range_rows", [3, 10_000])
def test_every_source_is_taken_to_its_target(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    texts = [None, "", " \t", "one", "a b\nc", "x " * 400] + [f"w{i} " * (i % 13) for i in range(200)]
    rows = [(i, text, ["a", "b", "", None, "é"][min(4, i % 9)]) for i, text in enumerate(texts)]
    rows += [(1000, "same row", "a")] * 5 + [(None, "no id", "b"), (1001, "", "empty source")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, source string, target double")
    found = mixing.mix(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert sorted((str(r["doc_id"]), r["size"]) for r in found) == sorted((str(i), len(re.findall(mixing.WORD, text or ""))) for i, text, _ in rows)
    wanted = deal(sizes)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(wanted[r["source"]])
    assert all(abs(taken[x] - wanted[x]) <= 0.5 + 1e-6 for x in sizes)


def test_passes_repeat_texts_and_cut_the_last_one(spark):
    mixed = spark.createDataFrame([(1, " a b\n c ", 3, 0), (2, " a b\n c ", 3, 2), (3, " a b\n c ", 3, 3), (4, " a b\n c ", 3, 4), (5, "a b", 2, 4)], "doc_id long, text string, size long, taken long")
    found = sorted((r["doc_id"], r["epoch"], r["text"]) for r in mixing.passes(mixed).collect())
    assert found == [(2, 0, " a b"), (3, 0, " a b\n c "), (4, 0, " a b\n c "), (4, 1, " a"), (5, 0, "a b"), (5, 1, "a b")]


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
