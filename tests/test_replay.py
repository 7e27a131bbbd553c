"""The replay of the bank's history against a plain serial loop."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tally.operators import replay
from tally.plans import bank
from tests.serial_ledger import _trim, account, amount


def _serial(commands, requests, holders, accounts):
    """{user_id: [number, opened, closed, balance]} and the journal's number of rows."""
    ever = {a["user_id"]: [a["account_number"], None, None, a["balance"]] for a in accounts}
    present = {h["user_id"]: _trim(h["username"]) for h in holders}
    last_user, last_number = max([*ever, *present], default=0), max((x[0] for x in ever.values()), default=0)
    live, entries = set(ever), 0
    steps = [(c["ts"], 0, c["seq"], c) for c in commands] + [(r["ts"], 1, s, r) for s, r in {r["seq"]: r for r in requests}.items()]
    for ts, is_request, _, row in sorted(steps, key=lambda step: step[:3]):
        if not is_request:
            name = _trim(row["username"])
            holding = [user for user, held in present.items() if held == name]
            if row["command"] == "open" and name and None not in (row["secret"], row["balance"]) and not holding:
                last_user, last_number = last_user + 1, last_number + 1
                present[last_user], ever[last_user] = name, [last_number, ts, None, row["balance"]]
                live.add(last_user)
            elif row["command"] == "close" and holding:
                present.pop(max(holding))
                if max(holding) in live:
                    live.remove(max(holding))
                    ever[max(holding)][2] = ts
            continue
        kind, cents = (_trim(row["kind"]) or "").lower(), amount(row["amount"])
        to = next((u for u in live if ever[u][0] == account(row["to_account"])), None) if kind == "transfer" else row["user_id"]
        if kind not in ("deposit", "withdraw", "transfer") or cents is None or row["user_id"] not in live or to is None:
            continue
        if kind == "deposit":
            ever[to][3] += cents
        elif ever[row["user_id"]][3] >= cents:
            ever[row["user_id"]][3] -= cents
            if kind == "transfer":
                ever[to][3] += cents
        else:
            continue
        entries += 2 if kind == "transfer" else 1
    return ever, entries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_history_equals_a_serial_loop(spark, folder, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).collect()
    expected, entries = _serial(rows("account_commands"), rows("money_requests"), rows("holders"), rows("accounts"))
    found = bank.bank_replay(spark, data_dir, scratch).collect()
    assert len(found) == len(expected)
    assert {row["user_id"]: list(row)[1:] for row in found} == expected
    stored = lambda name: spark.read.parquet(os.path.join(scratch, name))
    assert stored("journal").count() == entries
    assert stored("accounts").count() == sum(life[2] is None for life in expected.values())


def test_names_are_reused_and_requests_meet_the_account_of_their_time(spark):
    # Made-up history: two holders share a name, which is then closed, opened and closed again.
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    commands = [(1, at(1), "open"), (2, at(2), "close"), (3, at(3), "open"), (4, at(4), "close"), (5, at(5), "open"), (6, at(5), "open"),
                (7, at(7), "close"), (8, at(8), "close"), (9, at(9), "open")]
    commands = [(seq, ts, command, " ann", "s", "Ann", Decimal(10)) for seq, ts, command in commands]
    requests = [(5, at(5), 3, "deposit", "1", None), (4, at(6), 3, "transfer", "4", "101"), (3, at(7), 3, "deposit", "50", None),
                (2, at(3), 1, "transfer", "5", "102"), (1, at(2), 1, "transfer", "5", "102")]
    holders = [(1, "ann", "x", "A"), (2, "ann ", "x", "B")]
    accounts = [(1, 101, Decimal(5)), (2, 102, Decimal(6))]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (commands, "seq long, ts timestamp_ntz, command string, username string, secret string, name string, balance decimal(18,2)"),
        (requests, "seq long, ts timestamp_ntz, user_id long, kind string, amount string, to_account string"),
        (holders, "user_id long, username string, password_hash string, name string"),
        (accounts, "user_id long, account_number long, balance decimal(18,2)"))]
    expected, _ = _serial(*[table.collect() for table in tables])
    lives = replay.account_lives(replay.holder_lives(tables[0], tables[2], tables[3]), tables[3]).checkpoint()
    assert {row["user_id"]: (row["opened"], row["closed"]) for row in lives.collect()} == {
        1: (None, at(4)), 2: (None, at(2)), 3: (at(5), at(7)), 4: (at(9), None)}
    settled = replay.settle_history(tables[1], lives)
    assert {row["user_id"]: row["balance"] for row in settled.balances.collect()} == {user: life[3] for user, life in expected.items()}
    assert {row["seq"]: row["status"] for row in settled.requests.collect()} == {
        1: "unknown_receiver", 2: "unknown_receiver", 3: "unknown_account", 4: "unknown_receiver", 5: "ok"}
