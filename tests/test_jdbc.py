"""Relational databases, with an embedded one that lives in the session's own process."""

import uuid

import pytest

from tally.sources import jdbc

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture()
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_ranges_hold_equally_many_rows(spark, url):
    # Nine of ten keys lie in a stretch of 9,000, the others up to a billion; one row has no key.
    keys = spark.range(9000).selectExpr("id + 500000 as id").union(spark.range(1, 1001).selectExpr("id * 1000000 as id"))
    jdbc.write_jdbc(keys.union(spark.sql("select cast(null as bigint)")).coalesce(1), url, "numbers", DERBY)
    read = jdbc.read_jdbc(spark, url, "numbers", "id", 8, DERBY)
    sizes = sorted(row[1] for row in read.selectExpr("spark_partition_id() as p").groupBy("p").count().collect())
    assert sum(sizes) == 10_001 and len(sizes) == 8
    assert sizes[-1] <= 2 * sizes[4]
    assert read.exceptAll(keys).collect() == [(None,)]


def test_few_and_equal_keys_are_read_once(spark, url):
    for name, rows in {"none": [], "one": [(5,)], "equal": [(7,)] * 50 + [(8,)], "negative": [(-9,), (-3,), (0,), (4,)]}.items():
        jdbc.write_jdbc(spark.createDataFrame(rows, "id long"), url, f"t_{name}", DERBY)
        assert sorted(tuple(r) for r in jdbc.read_jdbc(spark, url, f"t_{name}", "id", 4, DERBY).collect()) == rows


def test_publishing_changes_only_what_differs(spark, url):
    schema = "id long, name string, balance decimal(18,2)"
    publish = lambda rows: jdbc.publish_changes(spark.createDataFrame(rows, schema), url, "holders", "id", DERBY, text_bytes=20)
    stored = lambda: sorted((r[0], r[1], r[2] and int(r[2])) for r in spark.read.jdbc(url, "holders", properties=DERBY).collect())
    first = [(1, "ann", None), (2, None, None), (3, "cy", None)]
    assert publish(first + first[:1]) == (0, 3)  # a row staged twice is stored once
    assert publish(first) == (0, 0)
    second = [(1, "ann", None), (2, "bo", None), (4, "di", None)]
    assert publish(second) == (2, 2)
    assert stored() == second
    with pytest.raises(Exception, match="more than 20 bytes"):
        publish([(5, "e" * 21, None)])
    assert stored() == second


def test_a_failed_publication_changes_nothing(spark, url):
    jdbc.write_jdbc(spark.createDataFrame([(1, 5)], "id long, n long"), url, "counts", DERBY)
    jdbc._in_one_transaction(spark, url, DERBY, ['ALTER TABLE counts ADD CONSTRAINT small CHECK ("n" < 10)'])
    with pytest.raises(Exception, match="(?i)small"):
        jdbc.publish_changes(spark.createDataFrame([(2, 50)], "id long, n long"), url, "counts", "id", DERBY)
    assert [tuple(r) for r in spark.read.jdbc(url, "counts", properties=DERBY).collect()] == [(1, 5)]
