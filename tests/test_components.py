from tally.operators import components


def test_components_of_chains_stars_and_loops(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB_EDGES", 3)
    edges = [(i, i + 1) for i in range(100, 150)] + [(7, i) for i in range(8, 30)] + [(1, 1), (None, 5), (40, 41), (41, 40)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted([(i, 100) for i in range(100, 151)] + [(i, 7) for i in range(7, 30)] + [(40, 40), (41, 40)])
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
