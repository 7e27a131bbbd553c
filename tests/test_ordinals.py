"""Skew-safe numbering equals row_number, also with one key holding most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.operators.ordinals import first_rows, with_global_position, with_position_within


def _data(spark):
    rng = random.Random(7)
    rows = [(i, 1 if rng.random() < 0.6 else rng.randint(2, 40), rng.randint(0, 20)) for i in range(5000)]
    return spark.createDataFrame(rows, "id bigint, key bigint, score bigint").repartition(13)


def test_global_position(spark):
    df = _data(spark)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_global_position(df, order, num_partitions=7).collect()}
    want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_position_within_hot_key(spark):
    df = _data(spark)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_position_within(df, ["key"], order, num_partitions=9).collect()}
    w = Window.partitionBy("key").orderBy(*order)
    want = {r.id: r.p for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_first_rows(spark):
    df = _data(spark)
    top = first_rows(df, [F.col("score").desc(), F.col("id").asc()], 5).orderBy("position").collect()
    assert [r.position for r in top] == [1, 2, 3, 4, 5]
    assert all(r.score == 20 for r in top)


def test_running_flag_count_within_hot_key(spark):
    df = _data(spark).withColumn("flag", F.col("score") % 3 == 0)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: (r.position, r.flags) for r in
           with_position_within(df, ["key"], order, num_partitions=9, count_flag="flag", count_name="flags").collect()}
    w = Window.partitionBy("key").orderBy(*order)
    running = F.sum(F.when(F.col("flag"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    want = {r.id: (r.p, r.c) for r in df.select("id", F.row_number().over(w).alias("p"), running.alias("c")).collect()}
    assert got == want


def test_pieces_of_many_keys_are_not_broadcast(spark):
    def hints(n):
        numbered = with_position_within(spark.range(n), ["id"], [F.col("id")], num_partitions=2)
        return numbered._jdf.queryExecution().analyzed().toString().lower().count("strategy=broadcast")

    # The offsets of the partitions always are.
    assert 0 < hints(150_000) == hints(1000) - 1
