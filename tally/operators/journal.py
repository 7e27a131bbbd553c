"""Journals: the legacy exported journal and the journal produced by settlement.

The legacy journal stores unsigned amounts as currency text ('$1,234.50'). Credit
types (deposit, deposit(initial), transfer(received)) add to a balance and every
other type subtracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.money import MONEY, currency_text, parse_currency_text, signed_journal_amount
from tally.functions.text import jvm_trim
from tally.operators.accounts import holder_by_name
from tally.operators.ordinals import broadcast_if_small, with_position_within


def import_legacy_journal(entries: DataFrame) -> DataFrame:
    """Legacy rows with exact decimal amounts; ``parsed`` is false where the text is unreadable."""
    amount = parse_currency_text("amount")
    return entries.select("entry_id", "user_id", "transaction_type", amount.alias("amount"), "time",
                          amount.isNotNull().alias("parsed"))


def legacy_journal_totals(entries: DataFrame) -> DataFrame:
    """Per user: entries, unreadable amounts, net signed amount, first and last time."""
    imported = import_legacy_journal(entries)
    signed = signed_journal_amount("transaction_type", "amount")
    return imported.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~F.col("parsed"), 1)).alias("unreadable"),
        F.coalesce(F.sum(signed), F.lit(0)).cast(MONEY).alias("net"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def legacy_statement(entries: DataFrame) -> DataFrame:
    """Every user's legacy history numbered from 1 by entry_id, with signed amounts."""
    imported = import_legacy_journal(entries)
    signed = imported.select("user_id", "entry_id", "transaction_type",
                             signed_journal_amount("transaction_type", "amount").alias("signed_amount"), "time")
    numbered = with_position_within(signed, ["user_id"], [F.col("entry_id").asc()], name="number")
    return numbered.select("user_id", "number", "entry_id", "transaction_type", "signed_amount", "time")


def statement_requests(commands: DataFrame, holders: DataFrame, entries: DataFrame) -> DataFrame:
    """Each 'history' command with the named holder's numbered legacy statement."""
    asks = (commands.where(F.col("command") == "history").select("seq", jvm_trim("username").alias("name"))
            .join(holder_by_name(holders), "name").select("seq", "user_id"))
    statement = legacy_statement(entries)
    return statement.join(broadcast_if_small(asks), "user_id").select(
        "seq", "user_id", "number", "entry_id", "transaction_type", "signed_amount")


def settled_statements(journal: DataFrame) -> DataFrame:
    """Each user's settled journal rows numbered from 1 by (seq, leg), with signed amounts."""
    signed = journal.select("user_id", "seq", "leg", "transaction_type",
                            signed_journal_amount("transaction_type", "amount").alias("signed_amount"), "ts")
    numbered = with_position_within(signed, ["user_id"], [F.col("seq").asc(), F.col("leg").asc()], name="number")
    return numbered.select("user_id", "number", "seq", "leg", "transaction_type", "signed_amount", "ts")


def export_journal_text(journal: DataFrame) -> DataFrame:
    """The journal with amounts as the bank stores them ('$1,234.50')."""
    return journal.select("seq", "leg", "user_id", "transaction_type",
                          currency_text("amount").alias("amount_text"), "ts")
