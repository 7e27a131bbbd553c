"""A plain serial loop over money requests: the rule the Spark settlement must equal."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, Decimal

_EDGE = "".join(chr(i) for i in range(33))
_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _trim(s):
    return None if s is None else s.strip(_EDGE)


def amount(text):
    t = _trim(text)
    if t is None or not _NUMBER.match(t):
        return None
    value = abs(Decimal(t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    return value if value < Decimal(10) ** 16 else None


def account(text):
    if text is None:
        return None
    t = _trim(text.replace("-", ""))
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2 ** 63 else None


def settle(requests, accounts):
    """requests: (seq, user_id, kind, amount, to_account) rows; accounts: (user_id, number, balance).

    Returns ({seq: status}, {user_id: balance}, journal rows (seq, leg, user_id, type, amount)).
    """
    balance = {u: Decimal(b) for u, _, b in accounts}
    owner = {n: u for u, n, _ in accounts}
    statuses, journal, seen = {}, [], set()
    for seq, user, kind, amt_text, to_text in sorted(requests, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        k = _trim(kind)
        k = k.lower() if k is not None else None
        amt = amount(amt_text)
        to = account(to_text) if k == "transfer" else None
        if k not in ("deposit", "withdraw", "transfer") or amt is None or (k == "transfer" and to is None):
            status = "invalid"
        elif user not in balance:
            status = "unknown_account"
        elif k == "transfer" and to not in owner:
            status = "unknown_receiver"
        elif k != "deposit" and balance[user] - amt < 0:
            status = "insufficient_funds"
        else:
            status = "ok"
            if k == "deposit":
                balance[user] += amt
                journal.append((seq, 0, user, "deposit", amt))
            elif k == "withdraw":
                balance[user] -= amt
                journal.append((seq, 0, user, "withdraw", amt))
            else:
                balance[user] -= amt
                balance[owner[to]] += amt
                journal.append((seq, 0, user, "transfer(sent)", amt))
                journal.append((seq, 1, owner[to], "transfer(received)", amt))
        statuses[seq] = status
    return statuses, balance, journal
