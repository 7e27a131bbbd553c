import numpy as np
import pytest

from tally.llm import bit_sliced, multi_index


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: random ones, a large group of equal ones, a repeated row, and unusable ones."""
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(0, 0.2, 8).tolist()) for i in range(400)] + [(i, [0.25] * 8) for i in range(400, 500)]
    odd = [(None, [0.1] * 8), (500, None), (501, [float("nan")] * 8), (502, [0.1, None] * 4), (503, [float("inf")] * 8), (504, [1.0]), rows[7]]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def _expected(ids, x, queries, k):
    scores = x @ x.T
    return {q: [(int(ids[j]), scores[q, j]) for j in np.lexsort((ids, -scores[q])) if j != q][:k] for q in queries}


def test_bit_sliced_search_equals_a_full_sort(vectors):
    rows, frame = vectors
    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    found = {}
    for row in bit_sliced.search(frame, frame.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert found == _expected(np.arange(500), x, range(0, 500, 50), 5)


def test_multi_index_finds_most_neighbours_and_exact_scores(vectors):
    rows, frame = vectors
    x = np.array([v for _, v in rows], np.float32).astype(float)
    expected, hits = _expected(np.arange(500), x, range(0, 500, 20), 20), 0
    found = multi_index.search(frame, frame.where("vec_id % 20 = 0"), k=20).collect()
    for row in found:
        assert row["score"] == pytest.approx(x[row["query_id"]] @ x[row["vec_id"]], abs=1e-12)
        hits += row["vec_id"] in dict(expected[row["query_id"]])
    assert len(found) == 25 * 20 and hits >= 0.9 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [0.5, 0.5]), (1, [0.5, 0.1]), (100, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert bit_sliced.search(few, few.where("vec_id = 0")).count() == 2
    assert multi_index.search(few, few.where("vec_id = 0")).count() == 1
    assert bit_sliced.search(few.limit(0), few.limit(0)).count() == multi_index.search(few.limit(0), few.limit(0)).count() == 0


def test_small_tables_give_all_the_neighbours_they_have(spark):
    draw = np.random.default_rng(5)
    for n in (10, 25):
        few = spark.createDataFrame([(i, draw.normal(0, 1, 8).tolist()) for i in range(n)], "vec_id long, embedding array<float>")
        counts = multi_index.search(few, few, k=20).groupBy("query_id").count().collect()
        assert [row["count"] for row in counts] == [min(20, n - 1)] * n
