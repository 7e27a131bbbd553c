from hashlib import sha256

import pytest

from tally.llm import merkle


def h(text):
    return sha256(text.encode()).hexdigest()


def grow(leaves):
    """All levels of the tree over a list of digests."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels, at):
    found = []
    for level in levels[:-1]:
        found += [x for i, x in enumerate(level) if i // 8 == at // 8 and i != at]
        at //= 8
    return "".join(found)


def fold(levels, at, digest):
    for level in levels[:-1]:
        run = [digest if i == at else x for i, x in enumerate(level) if i // 8 == at // 8]
        digest, at = h("".join(run)), at // 8
    return digest


@pytest.mark.parametrize("part", [8, 64, merkle.PART_LEAVES])
def test_proofs_equal_those_of_plain_trees(spark, monkeypatch, part):
    monkeypatch.setattr(merkle, "PART_LEAVES", part)
    # One tree per name: a null, an empty and a non-ASCII one, a single leaf, repeated ids and rows, a null id.
    rows = [(i, None if i % 10 < 5 else "de") for i in range(300)] + [(i, x) for i, x in enumerate(["", "é", "z"] + [f"l{i}" for i in range(9)])]
    rows += [(7, "z"), (7, "z"), (None, "z")]
    data = spark.createDataFrame([(i, x, h(f"{i} {x}"), h("changed") if i and i % 3 == 0 else h(f"{i} {x}")) for i, x in rows], "id long, kind string, digest string, now string")
    leaves, nodes = merkle.build(data, tree="kind", key="id", carried=["now"])
    found = sorted(map(tuple, merkle.prove(leaves, nodes, key="id", presented="now").collect()), key=str)

    by_kind = {}
    for i, x in rows:
        by_kind.setdefault(x, []).append((i is not None, i or 0, h(f"{i} {x}"), i))
    kinds = sorted(by_kind, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: grow([row[2] for row in sorted(by_kind[x], key=lambda r: r[:3])]) for x in kinds}
    top = grow([trees[x][-1][0] for x in kinds])
    wanted = []
    for slot, x in enumerate(kinds):
        for at, (_, _, leaf, i) in enumerate(sorted(by_kind[x], key=lambda r: r[:3])):
            folded = fold(top, slot, fold(trees[x], at, h("changed") if i and i % 3 == 0 else leaf))
            wanted.append((i, leaf, trees[x][-1][0], top[-1][0], beside(trees[x], at) + beside(top, slot), folded, folded == top[-1][0]))
    assert found == sorted(wanted, key=str)


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(1, "x", h("a"))], "id long, kind string, digest string")
    leaves, nodes = merkle.build(one, tree="kind", key="id")
    assert [tuple(r) for r in merkle.prove(leaves, nodes, key="id").collect()] == [(1, h("a"), h("a"), h("a"), "", h("a"), True)]
    leaves, nodes = merkle.build(one.limit(0), tree="kind", key="id")
    assert merkle.prove(leaves, nodes, key="id").count() == 0


def test_row_digests_count_each_value_with_its_length(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(merkle.row_digest(*map(spark_column, "abc"))).first()
    assert row[0] == h("2:12-2:é")


def spark_column(name):
    from pyspark.sql import functions as F

    return F.col(name)
