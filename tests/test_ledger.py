"""Settlement equals a serial loop; the laws of the ledger hold."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators import ledger
from tally.sources.tables import read_table
from tests import serial_ledger

REQUEST_SCHEMA = "seq bigint, ts timestamp_ntz, user_id bigint, kind string, amount string, to_account string"
ACCOUNT_SCHEMA = "user_id bigint, account_number bigint, balance decimal(18,2)"
T0 = dt.datetime(2024, 1, 1)


def _frames(spark, requests, accounts):
    req = spark.createDataFrame([(s, T0 + dt.timedelta(minutes=s), u, k, a, t) for s, u, k, a, t in requests],
                                REQUEST_SCHEMA)
    acc = spark.createDataFrame([(u, n, Decimal(b)) for u, n, b in accounts], ACCOUNT_SCHEMA)
    return req, acc


def _check_against_serial(spark, requests, accounts):
    req, acc = _frames(spark, requests, accounts)
    settled = ledger.settle_requests(req, acc)
    expected_status, expected_balance, expected_journal = serial_ledger.settle(requests, accounts)
    got_status = {r.seq: r.status for r in settled.requests.collect()}
    got_balance = {r.user_id: r.balance for r in settled.balances.collect()}
    got_journal = sorted((r.seq, r.leg, r.user_id, r.transaction_type, r.amount)
                         for r in ledger.journal_entries(settled).collect())
    assert got_status == expected_status
    assert got_balance == {u: b.quantize(Decimal("0.01")) for u, b in expected_balance.items()}
    assert got_journal == sorted(expected_journal)
    return settled


def test_hand_made_ledger(spark):
    accounts = [(1, 100001, "100.00"), (2, 100002, "0.00"), (3, 100003, "-5.00")]
    requests = [
        (1, 2, "withdraw", "10", None),          # a later credit does not help
        (2, 1, "transfer", "60", "100-002"),     # the dash is stripped
        (3, 2, "transfer", "60", "100003"),      # funded by request 2
        (4, 1, "withdraw", "50", None),          # refused, not journaled
        (5, 1, "withdraw", "40", None),          # a running sum would refuse this
        (6, 3, "transfer", "55", "100003"),      # self-transfer
        (7, 1, "transfer", "1", "999999"),       # receiver checked before funds
        (8, 2, "deposit", "-7.5", None),         # absolute value
        (9, 1, "transfer", "5", "100001"),       # cannot fund itself
    ]
    settled = _check_against_serial(spark, requests, accounts)
    statuses = [r.status for r in settled.requests.orderBy("seq").collect()]
    assert statuses == ["insufficient_funds", "ok", "ok", "insufficient_funds", "ok", "ok", "unknown_receiver",
                        "ok", "insufficient_funds"]
    assert {r.user_id: r.balance for r in settled.balances.collect()} == {
        1: Decimal("0.00"), 2: Decimal("7.50"), 3: Decimal("55.00")}
    assert ledger.journal_entries(settled).count() == 8


def test_chained_transfers_need_several_rounds(spark):
    # Each account could only be funded by the transfer just before it, and the first
    # one is refused, so the whole chain is refused one round at a time.
    accounts = [(u, 100000 + u, "0.00") for u in range(1, 8)]
    requests = [(u, u, "transfer", "10", str(100001 + u)) for u in range(1, 7)]
    requests += [(100 + u, u, "withdraw", "1", None) for u in range(1, 8)]
    settled = _check_against_serial(spark, requests, accounts)
    assert settled.rounds >= 6
    assert {r.status for r in settled.requests.collect()} == {"insufficient_funds"}


@pytest.mark.parametrize("first_balance", ["0.00", "10.00"])
def test_long_chains_take_few_rounds(spark, first_balance):
    n = 10_000
    accounts = [(u, 100000 + u, first_balance if u == 1 else "0.00") for u in range(1, n + 2)]
    requests = [(10 * u, u, "transfer", "10", str(100001 + u)) for u in range(1, n + 1)]
    # A second group that is settled early, and requests in between that use up some links' money.
    accounts += [(50_000, 150_000, "5.00"), (50_001, 150_001, "0.00")]
    requests += [(1, 50_000, "transfer", "5", "150001"), (2, 50_001, "withdraw", "5", None), (10 * n - 5005, n - 500, "withdraw", "3", None),
                 (10 * n + 1, n + 1, "deposit", "1", None)]
    assert _check_against_serial(spark, requests, accounts).rounds < 10


def test_whole_tables_against_serial_loop(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        raw = pd.read_parquet(f"{folder}/money_requests.parquet")
        acc = pd.read_parquet(f"{folder}/accounts.parquet")
        requests = list(zip(raw.seq.tolist(), raw.user_id.tolist(), raw.kind.tolist(), raw.amount.tolist(),
                            raw.to_account.tolist()))
        accounts = [(u, n, str(b)) for u, n, b in zip(acc.user_id.tolist(), acc.account_number.tolist(),
                                                       acc.balance.tolist())]
        expected_status, expected_balance, _ = serial_ledger.settle(requests, accounts)
        settled = ledger.settle_requests(read_table(spark, folder, "money_requests"),
                                         read_table(spark, folder, "accounts"))
        assert {r.seq: r.status for r in settled.requests.collect()} == expected_status
        assert {r.user_id: r.balance for r in settled.balances.collect()} == expected_balance


def test_laws_on_whole_tables(spark, sf0001):
    raw = read_table(spark, sf0001, "money_requests")
    accounts = read_table(spark, sf0001, "accounts")
    settled = ledger.settle_requests(raw, accounts)
    assert all(r.balanced for r in ledger.reconcile(settled, accounts).collect())
    opening = {r.user_id: r.balance for r in accounts.collect()}
    closing = {r.user_id: r.balance for r in settled.balances.collect()}
    ok = [r for r in settled.requests.collect() if r.status == "ok"]
    net = sum(r.amount for r in ok if r.kind == "deposit") - sum(r.amount for r in ok if r.kind == "withdraw")
    assert sum(closing.values()) - sum(opening.values()) == net
    assert all(closing[u] >= min(opening[u], 0) for u in opening)


def test_withdrawals_fold_and_deposits_and_transfers(spark, sf0001):
    raw = pd.read_parquet(f"{sf0001}/money_requests.parquet").drop_duplicates("seq").sort_values("seq")
    acc = pd.read_parquet(f"{sf0001}/accounts.parquet")
    balance = {u: Decimal(str(b)) for u, b in zip(acc.user_id, acc.balance)}
    deposits_only = dict(balance)
    refused = {u: 0 for u in balance}
    for r in raw.itertuples():
        kind = serial_ledger._trim(r.kind)
        kind = kind.lower() if kind else kind
        amt = serial_ledger.amount(r.amount)
        if r.user_id not in balance or amt is None:
            continue
        if kind == "deposit":
            balance[r.user_id] += amt
            deposits_only[r.user_id] += amt
        elif kind == "withdraw":
            if balance[r.user_id] - amt >= 0:
                balance[r.user_id] -= amt
            else:
                refused[r.user_id] += 1
    got = {r.user_id: (r.balance, r.refused) for r in
           ledger.apply_withdrawals(read_table(spark, sf0001, "money_requests"),
                                    read_table(spark, sf0001, "accounts")).collect()}
    assert got == {u: (balance[u], refused[u]) for u in balance}
    dep = {r.user_id: r.balance for r in ledger.apply_deposits(read_table(spark, sf0001, "money_requests"),
                                                               read_table(spark, sf0001, "accounts")).collect()}
    assert dep == deposits_only
    posted = ledger.post_transfers(read_table(spark, sf0001, "money_requests"), read_table(spark, sf0001, "accounts"))
    assert sum(r.balance for r in posted.collect()) == sum(Decimal(str(b)) for b in acc.balance)


_kinds = st.sampled_from(["deposit", "withdraw", "transfer", " Transfer ", "WITHDRAW", "refund", None])
_amounts = st.sampled_from(["10", "25.5", "0", "-7.25", "100.005", "NaN", "$5", "3e1", None, "60"])
_targets = st.sampled_from(["100001", "100-002", "100003", "100004", "999999", "x1", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 5), _kinds, _amounts, _targets), min_size=1, max_size=25))
def test_random_batches_equal_serial_loop(spark, rows):
    accounts = [(1, 100001, "20.00"), (2, 100002, "0.00"), (3, 100003, "-5.00"), (4, 100004, "50.00")]
    requests = [(i + 1, u, k, a, t) for i, (u, k, a, t) in enumerate(rows)]
    requests += requests[:2]   # repeated deliveries count once
    _check_against_serial(spark, requests, accounts)


def test_status_summary_and_balance_overwrites(spark, sf0001):
    raw = pd.read_parquet(f"{sf0001}/money_requests.parquet")
    acc = pd.read_parquet(f"{sf0001}/accounts.parquet")
    requests = list(zip(raw.seq.tolist(), raw.user_id.tolist(), raw.kind.tolist(), raw.amount.tolist(),
                        raw.to_account.tolist()))
    accounts = [(u, n, str(b)) for u, n, b in zip(acc.user_id.tolist(), acc.account_number.tolist(),
                                                   acc.balance.tolist())]
    statuses, _, _ = serial_ledger.settle(requests, accounts)
    kinds = {}
    for seq, _, kind, _, _ in requests:
        k = serial_ledger._trim(kind)
        kinds[seq] = k.lower() if k is not None else None
    expected = {}
    for seq, status in statuses.items():
        expected[(kinds[seq], status)] = expected.get((kinds[seq], status), 0) + 1
    settled = ledger.settle_requests(read_table(spark, sf0001, "money_requests"), read_table(spark, sf0001, "accounts"))
    got = {(r.kind, r.status): r.requests for r in ledger.status_summary(settled).collect()}
    assert got == expected
    updates = spark.createDataFrame([(1, 1, Decimal("5.00")), (2, 1, Decimal("7.00")), (1, 999999, Decimal("1.00"))],
                                    "seq bigint, user_id bigint, balance decimal(18,2)")
    accts = read_table(spark, sf0001, "accounts")
    after = {r.user_id: r.balance for r in ledger.set_balances(accts, updates).collect()}
    before = {r.user_id: r.balance for r in accts.collect()}
    assert after[1] == Decimal("7.00") and 999999 not in after
    assert {u: b for u, b in after.items() if u != 1} == {u: b for u, b in before.items() if u != 1}


def test_statements_totals_and_export_against_serial_journal(spark, sf0001):
    from tally.functions.money import parse_currency_text
    from tally.operators import journal as journals

    raw = pd.read_parquet(f"{sf0001}/money_requests.parquet")
    acc = pd.read_parquet(f"{sf0001}/accounts.parquet")
    requests = list(zip(raw.seq.tolist(), raw.user_id.tolist(), raw.kind.tolist(), raw.amount.tolist(),
                        raw.to_account.tolist()))
    accounts = [(u, n, str(b)) for u, n, b in zip(acc.user_id.tolist(), acc.account_number.tolist(),
                                                   acc.balance.tolist())]
    _, closing, expected_journal = serial_ledger.settle(requests, accounts)
    ts = dict(zip(raw.seq.tolist(), raw.ts.tolist()))
    settled = ledger.settle_requests(read_table(spark, sf0001, "money_requests"), read_table(spark, sf0001, "accounts"))
    entries = ledger.journal_entries(settled)

    per_user = {}
    for seq, leg, user, kind, amount in sorted(expected_journal):
        signed = amount if kind in ("deposit", "transfer(received)") else -amount
        per_user.setdefault(user, []).append((seq, leg, kind, signed))
    expected_statement = {(user, i + 1, seq, leg, kind, signed)
                          for user, rows in per_user.items() for i, (seq, leg, kind, signed) in enumerate(rows)}
    got_statement = {(r.user_id, r.number, r.seq, r.leg, r.transaction_type, r.signed_amount)
                     for r in journals.settled_statements(entries).collect()}
    assert got_statement == expected_statement
    opening = {u: Decimal(b) for u, _, b in accounts}
    for user, rows in per_user.items():
        assert opening[user] + sum(r[3] for r in rows) == closing[user]

    months = {}
    for seq, _, _, kind, amount in expected_journal:
        month = pd.Timestamp(ts[seq]).to_period("M").start_time.date()
        n, total = months.get((month, kind), (0, Decimal(0)))
        months[(month, kind)] = (n + 1, total + amount)
    got_months = {(r.month, r.transaction_type): (r.entries, r.amount)
                  for r in ledger.monthly_totals(entries).collect()}
    assert got_months == months
    for (month, kind), (n, total) in got_months.items():
        if kind == "transfer(sent)":
            assert got_months[(month, "transfer(received)")] == (n, total)

    exported = journals.export_journal_text(entries)
    back = exported.join(entries.select("seq", "leg", "amount"), ["seq", "leg"]).select(
        "amount", parse_currency_text("amount_text").alias("parsed"))
    assert back.where("amount <> parsed OR parsed IS NULL").count() == 0


def test_fold_windows_match_a_plain_loop():
    import numpy as np

    rng = np.random.default_rng(5)
    for credit_share in (0.1, 0.5, 0.9):
        n = 5000
        ops = np.where(rng.random(n) < credit_share, ledger.CREDIT, ledger.GUARDED_DEBIT).astype(np.int64)
        ops[0] = ledger.OPEN
        amounts = rng.integers(1, 5000, n).astype(np.int64)
        amounts[100] = 1 << 61   # too large for a windowed int64 sum; folded with Python integers
        accepted = np.ones(n, dtype=bool)
        balance = ledger._fold_run(ops, amounts, accepted, 0, n, 0)
        expected_ok, b = [], 0
        for op, amount in zip(ops.tolist(), amounts.tolist()):
            if op == ledger.OPEN:
                b = amount
            elif op == ledger.CREDIT:
                b += amount
            else:
                expected_ok.append(b - amount >= 0)
                b = b - amount if b - amount >= 0 else b
        assert balance == b
        assert accepted[ops == ledger.GUARDED_DEBIT].tolist() == expected_ok


def test_account_activity_against_serial_loop(spark, sf0001):
    raw = pd.read_parquet(f"{sf0001}/money_requests.parquet").drop_duplicates("seq")
    acc = pd.read_parquet(f"{sf0001}/accounts.parquet")
    requests = list(zip(raw.seq.tolist(), raw.user_id.tolist(), raw.kind.tolist(), raw.amount.tolist(),
                        raw.to_account.tolist()))
    accounts = [(u, n, str(b)) for u, n, b in zip(acc.user_id.tolist(), acc.account_number.tolist(),
                                                   acc.balance.tolist())]
    statuses, _, _ = serial_ledger.settle(requests, accounts)
    expected = {}
    for r in raw.itertuples():
        status = statuses[r.seq]
        if status not in ("ok", "insufficient_funds", "unknown_receiver"):
            continue
        key = (r.user_id, pd.Timestamp(r.ts).to_period("M").start_time.date(), serial_ledger._trim(r.kind).lower())
        ok, refused, amount = expected.get(key, (0, 0, Decimal(0)))
        if status == "ok":
            expected[key] = (ok + 1, refused, amount + serial_ledger.amount(r.amount))
        else:
            expected[key] = (ok, refused + 1, amount)
    settled = ledger.settle_requests(read_table(spark, sf0001, "money_requests"), read_table(spark, sf0001, "accounts"))
    got = {(r.user_id, r.month, r.kind): (r.accepted, r.refused, r.accepted_amount)
           for r in ledger.account_activity(settled).collect()}
    assert got == expected


def test_stored_outputs_share_one_join_of_all_requests(spark, sf0001, scratch, monkeypatch):
    from tally.plans import bank

    plans, save = {}, bank.store.save
    monkeypatch.setattr(bank.store, "save", lambda df, folder, name: plans.update({name: df._jdf.queryExecution().optimizedPlan().toString()}) or save(df, folder, name))
    bank.settle_and_store(spark, sf0001, scratch)
    assert "Join" not in plans["statuses"] + plans["journal"]
