"""Money requests: cleaning, guarded settlement, balances and the journal.

Settlement follows the bank's serial rule: requests apply one at a time in seq
order, a withdrawal or transfer is refused when it would leave the requester below
zero, and a refusal changes nothing. Within one account that is an ordered fold.
Transfers tie accounts together, because an accepted transfer funds the receiver's
later requests. :func:`settle_requests` therefore iterates:

1. assume every valid transfer is accepted;
2. fold every account the requests touch over its own requests plus the credits of
   the transfers currently assumed accepted, in (seq, leg) order;
3. take the transfers the folds accepted as the next assumption, until the set is
   unchanged; only the receivers of transfers that flipped need a new fold.

A decision depends only on earlier decisions, so each round fixes at least the
earliest wrong one; the fixed point is the serial result. Long chains of transfers that
fund each other would need a round per link. After a few rounds, the accounts that can
still change are therefore split into groups that no transfer connects, and each group is
settled in one pass in serial order. Each round's fold output is checkpointed to cut
lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.money import MONEY, parse_account_number, parse_request_amount
from tally.functions.text import jvm_trim
from tally.operators.components import components
from tally.operators.ordinals import BROADCAST_ROW_LIMIT, dedupe_by, latest_per_key

KINDS = ("deposit", "withdraw", "transfer")

# Event operations inside the per-account fold.
OPEN, CREDIT, GUARDED_DEBIT = 0, 1, 2
_LONG_MIN = -(1 << 63)

# Rounds in which all accounts are folded at once, before the rest is settled group by group.
PARALLEL_ROUNDS = 6

# peer is the receiving user of a transfer's debit; fold decisions carry it and the
# amount along, so the next round's credits need no join back to the requests.
FOLD_SCHEMA = "user_id bigint, seq bigint, accepted boolean, balance_cents bigint, peer bigint, cents bigint"


def clean_requests(raw: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, ts, user_id, kind, amount, to_account, problem.

    problem is the first of 'bad_kind', 'bad_amount', 'bad_account' that applies.
    """
    distinct = dedupe_by(raw, "seq")
    kind = F.lower(jvm_trim("kind"))
    cleaned = distinct.select(
        "seq", "ts", "user_id", kind.alias("kind"), parse_request_amount("amount").alias("amount"),
        F.when(kind == "transfer", parse_account_number("to_account")).alias("to_account"))
    problem = (F.when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), F.lit("bad_kind"))
               .when(F.col("amount").isNull(), F.lit("bad_amount"))
               .when((F.col("kind") == "transfer") & F.col("to_account").isNull(), F.lit("bad_account")))
    return cleaned.withColumn("problem", problem)


def _cents(col):
    return (F.col(col) * 100).cast("bigint")


# Events are folded in windows of this many rows. A cumulative sum assumes every debit
# in the window passes; if none would go below zero the window is done in one vector
# step, otherwise the window is finished from its first short debit with a plain loop.
# Either way the cost is linear, for accounts that are rarely refused and for accounts
# that are refused all the time.
FOLD_WINDOW = 1024
# Shorter runs (most accounts have only a few requests) are cheaper as a plain loop
# than as array operations.
VECTOR_MIN = 64
# Above this magnitude a window's int64 running sum could overflow; such windows are
# folded with Python integers.
_SAFE_CENTS = (1 << 62) // FOLD_WINDOW


def _fold_exact(ops, amounts, accepted, start: int, end: int, balance: int) -> int:
    for k, (op, amount) in enumerate(zip(ops[start:end].tolist(), amounts[start:end].tolist())):
        if op == OPEN:
            balance = amount
        elif op == CREDIT:
            balance += amount
        elif balance - amount >= 0:
            balance -= amount
        else:
            accepted[start + k] = False
    return balance


def _fold_run(ops, amounts, accepted, start: int, end: int, balance: int) -> int:
    """Fold one account's events ops[start:end] from ``balance``; marks refused debits."""
    i = start
    while i < end:
        if ops[i] == OPEN:
            balance = int(amounts[i])
            i += 1
            continue
        stop = min(end, i + FOLD_WINDOW)
        o, a = ops[i:stop], amounts[i:stop]
        if stop - i < VECTOR_MIN or abs(balance) >= _SAFE_CENTS or np.abs(a).max() >= _SAFE_CENTS:
            balance = _fold_exact(ops, amounts, accepted, i, stop, balance)
        else:
            running = balance + np.cumsum(np.where(o == CREDIT, a, -a))
            short = np.flatnonzero((o == GUARDED_DEBIT) & (running < 0))
            if short.size == 0:
                balance = int(running[-1])
            else:
                j = int(short[0])
                balance = _fold_exact(ops, amounts, accepted, i + j, stop, int(running[j] + a[j]))
        i = stop
    return balance


def _fold_accounts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold events sorted by (user_id, seq, leg); an account's balance is carried across
    Arrow batches, so an account of any size streams through in bounded memory."""
    current, balance = None, 0
    for pdf in batches:
        users = pdf["user_id"].to_numpy(dtype=np.int64)
        ops = pdf["op"].to_numpy(dtype=np.int64)
        amounts = pdf["cents"].to_numpy(dtype=np.int64)
        accepted = np.ones(len(pdf), dtype=bool)
        closed_users, closed_balances = [], []
        starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
        for start, end in zip(starts.tolist(), np.r_[starts[1:], len(users)].tolist()):
            user = int(users[start])
            if user != current:
                if current is not None:
                    closed_users.append(current)
                    closed_balances.append(balance)
                current, balance = user, 0
            balance = _fold_run(ops, amounts, accepted, start, end, balance)
        debit = ops == GUARDED_DEBIT
        decisions = pd.DataFrame({
            "user_id": pd.array(users[debit], dtype="Int64"),
            "seq": pd.array(pdf["seq"].to_numpy(dtype=np.int64)[debit], dtype="Int64"),
            "accepted": pd.array(accepted[debit], dtype="boolean"),
            "balance_cents": pd.array([None] * int(debit.sum()), dtype="Int64"),
            "peer": pd.array(pdf["peer"][debit].to_numpy(), dtype="Int64"),
            "cents": pd.array(amounts[debit], dtype="Int64")})
        if len(decisions):
            yield decisions
        if closed_users:
            yield _balance_rows(closed_users, closed_balances)
    if current is not None:
        yield _balance_rows([current], [balance])


def _balance_rows(users, balances) -> pd.DataFrame:
    n = len(users)
    return pd.DataFrame({"user_id": pd.array(users, dtype="Int64"), "seq": pd.array([None] * n, dtype="Int64"),
                         "accepted": pd.array([None] * n, dtype="boolean"),
                         "balance_cents": pd.array(balances, dtype="Int64"),
                         "peer": pd.array([None] * n, dtype="Int64"), "cents": pd.array([None] * n, dtype="Int64")})


def fold_events(events: DataFrame) -> DataFrame:
    """Run the ordered fold. Rows with a seq are debit decisions; rows without are the
    closing balance of each account (one per account with an OPEN event)."""
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = events.repartition(n, "user_id").sortWithinPartitions("user_id", "seq", "leg")
    return ordered.mapInPandas(_fold_accounts, FOLD_SCHEMA)


def _settle_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle groups of accounts one request after the other.

    Events are sorted by (group, seq, leg). Only the balances of one group are kept.
    ``pays`` marks transfers whose credit is made here, at once; credits of earlier ones are
    events of their own.
    """
    current, balances = None, {}
    for pdf in batches:
        users, ops, cents, peers, pays = (pdf[c].tolist() for c in ("user_id", "op", "cents", "peer", "pays"))
        accepted = [True] * len(pdf)
        for i, group in enumerate(pdf["root"].tolist()):
            if group != current:
                if balances:
                    yield _balance_rows([*balances], [*balances.values()])
                current, balances = group, {}
            user = users[i]
            if ops[i] == OPEN:
                balances[user] = cents[i]
            elif ops[i] == CREDIT:
                balances[user] += cents[i]
            elif balances[user] >= cents[i]:
                balances[user] -= cents[i]
                if pays[i]:
                    balances[int(peers[i])] += cents[i]
            else:
                accepted[i] = False
        debit = pdf["op"].to_numpy() == GUARDED_DEBIT
        if debit.any():
            decided = pdf.loc[debit, ["user_id", "seq", "peer", "cents"]].astype("Int64")
            yield decided.assign(accepted=pd.array(np.array(accepted)[debit], dtype="boolean"),
                                 balance_cents=pd.array([None] * len(decided), dtype="Int64"))[[*_balance_rows([], []).columns]]
    if balances:
        yield _balance_rows([*balances], [*balances.values()])


def _finish_groups(base_events: DataFrame, folded: DataFrame, accepted: DataFrame, flipped: DataFrame, first: int) -> DataFrame:
    """The final fold, given that only transfers from seq ``first`` on may still change.

    Transfers from then on connect accounts. Groups with an account in ``flipped`` are
    settled anew, in order; all other accounts keep their fold.
    """
    later = base_events.where(F.col("peer").isNotNull() & (F.col("seq") >= first))
    known = components(later.select(F.col("user_id").alias("a"), F.col("peer").alias("b"))).select(F.col("node").alias("user_id"), "root")
    alone = flipped.join(known, "user_id", "left_anti").select("user_id", F.col("user_id").alias("root"))
    open_groups = flipped.join(known, "user_id").select("root").distinct()
    groups = known.join(open_groups, "root").select("user_id", "root").union(alone).checkpoint(eager=True)
    events = base_events.unionByName(_credit_events(accepted.where(F.col("seq") < first))).join(groups, "user_id")
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (events.withColumn("pays", F.col("peer").isNotNull() & (F.col("seq") >= first))
               .repartition(n, "root").sortWithinPartitions("root", "seq", "leg"))
    return folded.join(groups, "user_id", "left_anti").unionByName(ordered.mapInPandas(_settle_in_order, FOLD_SCHEMA)).checkpoint(eager=True)


def _opening_events(accounts: DataFrame) -> DataFrame:
    return accounts.select("user_id", F.lit(_LONG_MIN).alias("seq"), F.lit(0).alias("leg"),
                           F.lit(OPEN).alias("op"), _cents("balance").alias("cents"),
                           F.lit(None).cast("bigint").alias("peer"))


@dataclass
class Settlement:
    """Result of settling a batch of requests against opening balances."""

    requests: DataFrame   # seq, ts, user_id, kind, amount, to_account, receiver_id, status
    balances: DataFrame   # user_id, account_number, balance
    rounds: int
    changed: DataFrame | None = None   # balances of the accounts the requests touched


def judge_static(cleaned: DataFrame, accounts: DataFrame) -> DataFrame:
    """Statuses decided without balances: invalid, unknown_account, unknown_receiver.

    Adds receiver_id (the user owning to_account) and a NULL status for requests that
    still need the fold. If ``accounts`` has the columns opened and closed, an account
    counts only for requests from the one moment on and before the other.
    """
    life = [F.col(c).alias(f"_{c}") for c in ("opened", "closed") if c in accounts.columns]
    open_then = (F.coalesce(F.col("_opened") <= F.col("ts"), F.lit(True)) & F.coalesce(F.col("ts") < F.col("_closed"), F.lit(True))
                 if life else F.lit(True))
    holders = accounts.select(F.col("user_id").alias("_has_account"), *life)
    receivers = accounts.select(F.col("account_number").alias("_number"), F.col("user_id").alias("receiver_id"), *life)
    joined = (cleaned.join(holders, (F.col("user_id") == F.col("_has_account")) & open_then, "left").drop("_opened", "_closed")
              .join(receivers, (F.col("to_account") == F.col("_number")) & open_then, "left").drop("_opened", "_closed", "_number"))
    status = (F.when(F.col("problem").isNotNull(), F.lit("invalid"))
              .when(F.col("_has_account").isNull(), F.lit("unknown_account"))
              .when((F.col("kind") == "transfer") & F.col("receiver_id").isNull(), F.lit("unknown_receiver")))
    return joined.withColumn("status", status).drop("_has_account")


def _request_events(pending: DataFrame) -> DataFrame:
    """Events every round shares: deposits and guarded debits of pending requests."""
    op = F.when(F.col("kind") == "deposit", F.lit(CREDIT)).otherwise(F.lit(GUARDED_DEBIT))
    receiver = F.col("receiver_id") if "receiver_id" in pending.columns else F.lit(None)
    peer = F.when(F.col("kind") == "transfer", receiver)
    return pending.select("user_id", "seq", F.lit(0).alias("leg"), op.alias("op"), _cents("amount").alias("cents"),
                          peer.cast("bigint").alias("peer"))


def _credit_events(accepted: DataFrame) -> DataFrame:
    """Receiver legs of accepted transfers, from rows of (seq, peer, cents)."""
    return accepted.select(F.col("peer").alias("user_id"), "seq", F.lit(1).alias("leg"), F.lit(CREDIT).alias("op"),
                           "cents", F.lit(None).cast("bigint").alias("peer"))


def settle_requests(raw: DataFrame, accounts: DataFrame) -> Settlement:
    """Settle raw money requests in seq order as if typed one by one."""
    return settle_cleaned(clean_requests(raw), accounts)


def settle_cleaned(cleaned: DataFrame, accounts: DataFrame) -> Settlement:
    """Settle requests that :func:`clean_requests` has read, in seq order.

    The first round folds every account. Later rounds refold only the accounts whose
    incoming credits changed, i.e. the receivers of transfers whose acceptance
    flipped, and keep every other account's previous fold.
    """
    judged = judge_static(cleaned, accounts).checkpoint(eager=True)
    pending = judged.where(F.col("status").isNull())
    # Only accounts that request or receive something are folded; every other
    # balance is carried over unchanged, so a small batch stays small.
    touched = (pending.select("user_id")
               .unionByName(pending.where(F.col("receiver_id").isNotNull()).select(F.col("receiver_id").alias("user_id")))
               .distinct())
    opening = _opening_events(accounts.join(touched, "user_id", "left_semi"))
    base_events = opening.unionByName(_request_events(pending)).checkpoint(eager=True)
    assumed = base_events.where(F.col("peer").isNotNull()).select("seq", "peer", "cents")
    folded = fold_events(base_events.unionByName(_credit_events(assumed))).checkpoint(eager=True)
    rounds, partitions = 1, folded.rdd.getNumPartitions()
    while True:
        accepted = folded.where(F.col("accepted") & F.col("peer").isNotNull()).select("seq", "peer", "cents")
        changes = (assumed.select("seq", F.col("peer").alias("_before"))
                   .join(accepted.select("seq", F.col("peer").alias("_after")), "seq", "full_outer")
                   .where(F.col("_before").isNull() | F.col("_after").isNull())
                   .groupBy(F.coalesce("_before", "_after").alias("user_id")).agg(F.min("seq").alias("first"))
                   .checkpoint(eager=True))
        changed, first = changes.agg(F.count("*"), F.min("first")).first()
        if changed == 0:
            break
        rounds += 1
        flipped = changes.select("user_id")
        if rounds > PARALLEL_ROUNDS:
            folded = _finish_groups(base_events, folded, accepted, flipped, first)
            break
        assumed = accepted
        dirty = F.broadcast(flipped) if changed <= BROADCAST_ROW_LIMIT else flipped
        events = base_events.join(dirty, "user_id", "left_semi").unionByName(
            _credit_events(accepted).join(dirty, "user_id", "left_semi"))
        # Coalesced, as the union would add partitions in every round.
        folded = (folded.join(dirty, "user_id", "left_anti").coalesce(partitions)
                  .unionByName(fold_events(events))
                  .checkpoint(eager=True))
    refused = folded.where(F.col("seq").isNotNull() & ~F.col("accepted"))
    statuses = (judged.join(refused.select("seq", F.lit("insufficient_funds").alias("_fold")), "seq", "left")
                .withColumn("status", F.coalesce("status", "_fold", F.lit("ok"))).drop("_fold", "problem"))
    closing = folded.where(F.col("seq").isNull()).select(
        "user_id", (F.col("balance_cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("_closing"))
    balances = accounts.join(closing, "user_id", "left").select(
        "user_id", "account_number", F.coalesce("_closing", "balance").alias("balance"))
    changed = accounts.join(closing, "user_id").select("user_id", "account_number", F.col("_closing").alias("balance"))
    return Settlement(statuses, balances, rounds, changed)


def set_balances(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite balances by user_id from ``updates`` (seq, user_id, balance).

    With several updates for one user the highest seq wins; updates for unknown
    users change nothing.
    """
    latest = latest_per_key(updates.select("user_id", "seq", "balance"), ["user_id"], "seq")
    return accounts.join(latest.select("user_id", F.col("balance").alias("_new")), "user_id", "left").select(
        "user_id", "account_number", F.coalesce("_new", "balance").cast(MONEY).alias("balance"))


def status_summary(settlement: Settlement) -> DataFrame:
    """Requests and their total amount per kind and status after settlement."""
    return settlement.requests.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def account_activity(settlement: Settlement) -> DataFrame:
    """Per requesting account, calendar month of ts and cleaned kind: accepted and
    refused requests and accepted amount. Invalid requests and requests from
    unknown accounts are left out."""
    decided = settlement.requests.where(F.col("status").isin("ok", "insufficient_funds", "unknown_receiver"))
    ok = F.col("status") == "ok"
    return decided.groupBy("user_id", F.trunc("ts", "month").alias("month"), "kind").agg(
        F.count(F.when(ok, 1)).alias("accepted"), F.count(F.when(~ok, 1)).alias("refused"),
        F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("accepted_amount"))


def settlement_statuses(settlement: Settlement) -> DataFrame:
    """seq, user_id, kind, amount (NULL if invalid), to_account, status."""
    return settlement.requests.select("seq", "user_id", "kind", "amount", "to_account", "status")


def journal_entries(settlement: Settlement) -> DataFrame:
    """Journal rows of accepted requests: one per deposit or withdrawal, two per transfer."""
    ok = settlement.requests.where(F.col("status") == "ok")
    legs = F.when(F.col("kind") == "transfer", F.array(
        F.struct(F.lit(0).alias("leg"), F.col("user_id").alias("uid"), F.lit("transfer(sent)").alias("t")),
        F.struct(F.lit(1).alias("leg"), F.col("receiver_id").alias("uid"), F.lit("transfer(received)").alias("t")),
    )).otherwise(F.array(F.struct(F.lit(0).alias("leg"), F.col("user_id").alias("uid"), F.col("kind").alias("t"))))
    exploded = ok.select("seq", "amount", "ts", F.inline(legs))
    return exploded.select("seq", "leg", F.col("uid").alias("user_id"), F.col("t").alias("transaction_type"),
                           "amount", "ts")


def reconcile(settlement: Settlement, accounts: DataFrame) -> DataFrame:
    """Opening balance + credits - debits against the settled closing balance, per account."""
    journal = journal_entries(settlement)
    credit = F.col("transaction_type").isin("deposit", "transfer(received)")
    sums = journal.groupBy("user_id").agg(
        F.sum(F.when(credit, F.col("amount"))).alias("credits"),
        F.sum(F.when(~credit, F.col("amount"))).alias("debits"))
    zero = F.lit(0).cast(MONEY)
    out = (accounts.select("user_id", "account_number", F.col("balance").alias("opening_balance"))
           .join(sums, "user_id", "left")
           .join(settlement.balances.select("user_id", F.col("balance").alias("closing_balance")), "user_id", "left")
           .select("user_id", "account_number", "opening_balance",
                   F.coalesce("credits", zero).cast(MONEY).alias("credits"),
                   F.coalesce("debits", zero).cast(MONEY).alias("debits"), "closing_balance"))
    return out.withColumn("balanced", (F.col("opening_balance") + F.col("credits") - F.col("debits"))
                          == F.col("closing_balance"))


def daily_balances(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Credits, debits and closing balance per account and calendar day with journal rows.

    ``accounts`` holds the balances before the journal. An entry counts on the day of its
    ts, so a balance can be below zero on a day whose credits were delivered earlier but
    dated later. The running sum covers one row per account and day, not the entries.
    """
    credit = F.col("transaction_type").isin("deposit", "transfer(received)")
    zero = F.lit(0).cast(MONEY)
    days = journal.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.coalesce(F.sum(F.when(credit, F.col("amount"))), zero).cast(MONEY).alias("credits"),
        F.coalesce(F.sum(F.when(~credit, F.col("amount"))), zero).cast(MONEY).alias("debits"))
    moved = F.sum(F.col("credits") - F.col("debits")).over(Window.partitionBy("user_id").orderBy("day"))
    return (days.withColumn("_moved", moved).join(accounts.select("user_id", "balance"), "user_id")
            .select("user_id", "day", "credits", "debits", (F.col("balance") + F.col("_moved")).cast(MONEY).alias("balance")))


def monthly_totals(journal: DataFrame) -> DataFrame:
    """Entries and unsigned volume per calendar month of ts and transaction type."""
    return journal.groupBy(F.trunc("ts", "month").alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").cast(MONEY).alias("amount"))


def _valid(raw: DataFrame, accounts: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    cleaned = clean_requests(raw).where(F.col("kind").isin(*kinds) & F.col("amount").isNotNull())
    return cleaned.join(accounts.select("user_id"), "user_id", "left_semi")


def apply_deposits(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances after adding every valid deposit; other kinds are ignored."""
    sums = _valid(raw, accounts, ("deposit",)).groupBy("user_id").agg(F.sum("amount").alias("_in"))
    return accounts.join(sums, "user_id", "left").select(
        "user_id", "account_number", (F.col("balance") + F.coalesce("_in", F.lit(0))).cast(MONEY).alias("balance"))


def apply_withdrawals(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deposits and guarded withdrawals in seq order; refusals counted per account."""
    valid = _valid(raw, accounts, ("deposit", "withdraw"))
    events = _opening_events(accounts).unionByName(_request_events(valid))
    folded = fold_events(events)
    refused = (folded.where(F.col("seq").isNotNull() & ~F.col("accepted"))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("refused")))
    closing = folded.where(F.col("seq").isNull()).select(
        "user_id", (F.col("balance_cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("balance"))
    return (accounts.select("user_id", "account_number").join(closing, "user_id", "left")
            .join(refused, "user_id", "left")
            .select("user_id", "account_number", "balance", F.coalesce("refused", F.lit(0)).alias("refused")))


def post_transfers(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances after posting every approved transfer, without a funds check."""
    transfers = _valid(raw, accounts, ("transfer",)).where(F.col("to_account").isNotNull())
    receivers = accounts.select(F.col("account_number").alias("to_account"), F.col("user_id").alias("receiver_id"))
    approved = transfers.join(receivers, "to_account")
    legs = approved.select(F.inline(F.array(
        F.struct(F.col("user_id").alias("uid"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("receiver_id").alias("uid"), F.col("amount").alias("delta")))))
    sums = legs.groupBy("uid").agg(F.sum("delta").alias("_net")).withColumnRenamed("uid", "user_id")
    return accounts.join(sums, "user_id", "left").select(
        "user_id", "account_number", (F.col("balance") + F.coalesce("_net", F.lit(0))).cast(MONEY).alias("balance"))
