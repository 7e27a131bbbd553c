"""Bank lookups with miss sentinels, open/close batches and the legacy journal.

Names and secrets below are made up for the tests.
"""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from tally.operators import journal

HOLDERS = "user_id bigint, username string, password_hash string, name string"
ACCOUNTS = "user_id bigint, account_number bigint, balance decimal(18,2)"
COMMANDS = ("seq bigint, ts timestamp_ntz, command string, username string, secret string, name string, "
            "balance decimal(18,2)")
T0 = dt.datetime(2024, 5, 1)


def _tables(spark):
    holders = spark.createDataFrame([(1, "ann", "h1", "Ann A"), (2, "Ann", "h2", None), (3, "bo ", "h3", "Bo"),
                                     (4, "ann", "h4", "Ann B")], HOLDERS)
    accts = spark.createDataFrame([(1, 100001, Decimal("10.00")), (3, 100003, Decimal("-5.00")),
                                   (9, 100009, Decimal("1.00"))], ACCOUNTS)
    return holders, accts


def test_legacy_journal(spark):
    entries = spark.createDataFrame([
        (1, 7, "deposit", "$1,234.50", T0), (2, 7, "withdraw", "12", None), (3, 7, "adjustment", "1.234,50 €", T0),
        (4, 7, "transfer(received)", None, T0), (5, 8, "deposit(initial)", " $0.99 ", T0 + dt.timedelta(days=1))],
        "entry_id bigint, user_id bigint, transaction_type string, amount string, time timestamp_ntz")
    totals = {r.user_id: (r.entries, r.unreadable, r.net) for r in journal.legacy_journal_totals(entries).collect()}
    assert totals == {7: (4, 2, Decimal("1222.50")), 8: (1, 0, Decimal("0.99"))}
    statement = [(r.number, r.entry_id, r.signed_amount) for r in
                 journal.legacy_statement(entries).where("user_id = 7").orderBy("number").collect()]
    assert statement == [(1, 1, Decimal("1234.50")), (2, 2, Decimal("-12.00")), (3, 3, None), (4, 4, None)]
    parsed = journal.import_legacy_journal(entries).where("parsed").select(
        F.col("entry_id").alias("seq"), F.lit(0).alias("leg"), "user_id", "transaction_type", "amount",
        F.col("time").alias("ts"))
    exported = journal.export_journal_text(parsed)
    assert [r.amount_text for r in exported.orderBy("seq").collect()] == ["$1,234.50", "$12.00", "$0.99"]

