"""Catalog round trips and the shape of the physical plans."""

import io
import os
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tally.operators import words
from tally.plans import bank, news
from tally.sources import catalog
from tally.sources.tables import SCHEMAS, read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_catalog_create_append_replace(spark, sf0001, scratch):
    catalog.create_tables(spark, "news_test", location=os.path.join(scratch, "news_test.db"))
    catalog.create_tables(spark, "news_test", location=os.path.join(scratch, "news_test.db"))
    users = read_table(spark, sf0001, "users")
    catalog.append_rows(users, "news_test.users")
    assert catalog.scan_table(spark, "news_test.users").count() == users.count()
    changed = catalog.scan_table(spark, "news_test.users").withColumn("deleted", F.lit(False))
    previous = catalog.replace_table(changed, "news_test.users")
    assert catalog.scan_table(spark, "news_test.users").where(~F.col("deleted")).count() == users.count()
    assert catalog.scan_table(spark, previous).count() == users.count()


def test_a_plain_table_can_be_replaced_and_readers_keep_their_version(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS plain_test LOCATION '{scratch}/plain_test.db'")
    spark.range(3).write.saveAsTable("plain_test.t")
    for n in (5, 7):
        before = spark.table("plain_test.t")
        rows = before.count()
        previous = catalog.replace_table(before.limit(0).union(spark.range(n)), "plain_test.t")
        assert (before.count() if n == 7 else rows, spark.table(previous).count(), spark.table("plain_test.t").count()) == (rows, rows, n)
    catalog.append_rows(spark.range(2), "plain_test.t")
    assert spark.table("plain_test.t").count() == 9


def test_a_rerun_replaces_only_its_months(spark, sf0001, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS months_test LOCATION '{scratch}/months_test.db'")
    table = "months_test.journal"
    entries = bank.settle_and_store(spark, sf0001, monthly_journal=table)["journal"]
    stored = lambda: sorted(spark.table(table).drop("month").collect())
    everything = sorted(entries.collect())
    assert stored() == everything
    march = entries.where("month(ts) = 3")
    catalog.replace_months(march, table)
    assert stored() == everything
    catalog.replace_months(march.limit(1), table)
    assert len(stored()) == len(everything) - march.count() + 1
    catalog.replace_months(entries.limit(1).withColumn("ts", F.lit(None).cast("timestamp_ntz")), table)
    assert spark.table(table).where("month is null").count() == 1
    spring = catalog.scan_months(spark, table, "2024-04-30", "2024-05-01")
    assert spring.count() == entries.where("month(ts) in (4, 5)").count()
    assert re.search(r"PartitionFilters: \[.*month", _plan(spring))
    scanned = spring.select("_metadata.file_path").distinct().collect()
    assert {re.search(r"month=([\d-]+)", row[0])[1] for row in scanned} == {"2024-04-01", "2024-05-01"}


def test_jobs_change_catalog_tables(spark, sf0001, scratch):
    tables = {"users": SCHEMAS["users"], "accounts": SCHEMAS["accounts"]}
    catalog.create_tables(spark, "jobs_test", location=os.path.join(scratch, "jobs_test.db"), tables=tables)
    for name in tables:
        catalog.append_rows(read_table(spark, sf0001, name), f"jobs_test.{name}")
    first = news.soft_delete_users(spark, sf0001, database="jobs_test").where("status = 'ok'")
    assert first.count() > 0
    assert spark.table("jobs_test.users").join(first, F.col("user_id") == F.col("target_id")).where("not deleted").count() == 0
    again = news.soft_delete_users(spark, sf0001, database="jobs_test")
    assert again.join(first, "seq").where(again["status"] == "ok").count() < first.count()  # deleted ones are gone
    expected = sorted(bank.set_balances(spark, sf0001, database="jobs_test").collect())
    assert sorted(spark.table("jobs_test.accounts").collect()) == expected == sorted(bank.set_balances(spark, sf0001).collect())


def test_bootstrap_is_idempotent(spark, sf0001, scratch):
    first = news.news_bootstrap(spark, sf0001, root_secret="made-up", database="news_boot",
                                out_dir=scratch).collect()
    second = news.news_bootstrap(spark, sf0001, root_secret="made-up", database="news_boot",
                                 out_dir=scratch).collect()
    assert sorted(first) == sorted(second)


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(words.saved_word_counts(read_table(spark, sf0001, "saved_words"),
                                         read_table(spark, sf0001, "users")))
    assert "PushedFilters: [IsNotNull(deleted)," in plan
    assert "ReadSchema: struct<user_id:bigint,deleted:boolean>" in plan


def _window_partitions(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[.*?\]\nArguments: \[.*?\], \[(.*?)\], \[", plan)


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from tally.__main__ import find_job, main

    assert find_job("term_relevancy") is not None
    out = os.path.join(scratch, "cli")
    assert main(["top_words_page", sf0001, "--out", out, "--shuffle-partitions", "8"]) == 0
    assert spark.read.parquet(out).count() == 20
