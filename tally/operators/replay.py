"""The bank's whole history in order of time: openings, closures and money requests together.

Whether an opening succeeds depends on who holds the username at that moment. Counting the
closures of a username answers that without a step-by-step fold: its first closures remove
the holders it started with, and from then on the username is free after every closure, so
the first valid opening before the next closure succeeds and that next closure ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import digest, jvm_trim
from tally.operators.ledger import Settlement, clean_requests, settle_cleaned
from tally.operators.ordinals import with_global_position, with_position_within


def holder_lives(commands: DataFrame, holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every holder there ever is: user_id, username, password_hash, name, opened, closed,
    and for those that a command opened also account_number and balance.

    ``opened`` and ``closed`` are the ts of the commands, NULL without one. New user ids and
    account numbers continue the largest ones in order of time.
    """
    valid_open = (F.col("command") == "open") & (F.col("username") != "") & F.col("secret").isNotNull() & F.col("balance").isNotNull()
    events = commands.withColumn("username", jvm_trim("username")).where(
        F.col("username").isNotNull() & (valid_open | (F.col("command") == "close")))
    events = with_position_within(events.withColumn("_close", F.col("command") == "close"), ["username"],
                                  [F.col("ts"), F.col("seq")], count_flag="_close", count_name="closures")
    # The closure that ends a life is found by its number within the username.
    ends = events.where("_close").select("username", F.col("closures").alias("ended_by"), F.col("ts").alias("closed"))

    named = holders.select("user_id", jvm_trim("username").alias("username"), "password_hash", "name")
    started = with_position_within(named, ["username"], [F.col("user_id").desc()], name="ended_by").join(
        ends, ["username", "ended_by"], "left")

    at_start = named.groupBy("username").agg(F.count(F.lit(1)).alias("_held"))
    details = F.struct("ts", "seq", "secret", "name", "balance")
    first = (events.where(~F.col("_close")).groupBy("username", "closures").agg(F.min_by(details, F.struct("ts", "seq")).alias("_open"))
             .join(at_start, "username", "left").where(F.col("closures") >= F.coalesce("_held", F.lit(0)))
             .select("username", (F.col("closures") + 1).alias("ended_by"), "_open.*"))
    opened = with_global_position(first, [F.col("ts"), F.col("seq")], name="_k").join(ends, ["username", "ended_by"], "left")
    last_user = holders.select("user_id").unionByName(accounts.select("user_id")).select(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    last_number = accounts.select(F.coalesce(F.max("account_number"), F.lit(0))).scalar()
    return opened.select(
        (last_user + F.col("_k")).alias("user_id"), "username", digest(F.col("secret")).alias("password_hash"), "name",
        F.col("ts").alias("opened"), "closed", (last_number + F.col("_k")).alias("account_number"), "balance",
    ).unionByName(started.select("user_id", "username", "password_hash", "name", "closed"), allowMissingColumns=True)


def account_lives(holders_ever: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account there ever is with its first balance, from :func:`holder_lives`.

    An account without a holder cannot be closed.
    """
    closures = holders_ever.where("opened IS NULL").select("user_id", "opened", "closed")
    columns = ["user_id", "account_number", "balance", "opened", "closed"]
    return accounts.join(closures, "user_id", "left").select(columns).unionByName(
        holders_ever.where("opened IS NOT NULL").select(columns))


def settle_history(raw: DataFrame, lives: DataFrame) -> Settlement:
    """Settle money requests by (ts, seq) against the accounts open at each request's ts.

    A command takes effect before the requests of the same ts. An account's final balance
    is the one it had when it was closed, since nothing reaches it afterwards.
    """
    timed = with_global_position(clean_requests(raw), [F.col("ts"), F.col("seq")], name="_order")
    timed = timed.withColumnRenamed("seq", "_request").withColumnRenamed("_order", "seq")
    settled = settle_cleaned(timed, lives)
    settled.requests = settled.requests.drop("seq").withColumnRenamed("_request", "seq")
    return settled
