"""Daily balances against a plain running sum over the journal."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from tally.plans import bank


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_follow_from_the_journal(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored = bank.settle_and_store(spark, data_dir)
    moved = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for row in stored["journal"].collect():
        side = 0 if row["transaction_type"] in ("deposit", "transfer(received)") else 1
        moved[row["user_id"], row["ts"].date()][side] += row["amount"]
    balance = {row["user_id"]: row["balance"] for row in spark.read.parquet(os.path.join(data_dir, "accounts.parquet")).collect()}
    expected = []
    for (user, day), (credits, debits) in sorted(moved.items()):
        balance[user] += credits - debits
        expected.append((user, day, credits, debits, balance[user]))
    assert [tuple(row) for row in bank.daily_balances(spark, data_dir).orderBy("user_id", "day").collect()] == expected
    closing = {row["user_id"]: row["balance"] for row in stored["accounts"].collect()}
    assert balance == closing
