"""Money text: request amounts, account numbers and the bank's currency strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import jvm_trim

MONEY = "decimal(18,2)"
# Amounts must stay below 10^16 to fit DECIMAL(18,2).
MONEY_LIMIT = 10 ** 16

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ZERO_NUMBER = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?$"
_LONG_FRACTION = r"(\.[0-9]{17})[0-9]*[1-9][0-9]*$"
# Stored journal amounts after the '$' and the thousands commas are dropped.
_PLAIN_CENTS = r"^[0-9]+(\.[0-9]{1,2})?$"
# Transaction types that add to a balance; every other type subtracts.
CREDIT_TYPES = ("deposit", "deposit(initial)", "transfer(received)")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_request_amount(c) -> Column:
    """Typed request amount: absolute value rounded half-even to cents.

    NULL when the text is not a plain number, is NaN or infinite, or reaches 10^16.
    Parsing goes through a wide decimal so the half-even rounding happens once.
    """
    text = jvm_trim(_col(c))
    # Digits beyond the decimal's scale only matter if one of them isn't zero; then the last place says so.
    text = F.regexp_replace(text, _LONG_FRACTION, "$11")
    wide = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("decimal(38,18)"))
    cents = F.bround(F.abs(wide), 2)
    # A zero with any exponent is zero, even where the exponent overflows the cast.
    zero = text.rlike(_ZERO_NUMBER)
    return F.when(zero, F.lit(0).cast(MONEY)).when(cents < F.lit(MONEY_LIMIT), cents.cast(MONEY))


def parse_account_number(c) -> Column:
    """Receiving account: every '-' removed, trimmed, then ASCII digits only."""
    text = jvm_trim(F.regexp_replace(_col(c), "-", ""))
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def parse_currency_text(c) -> Column:
    """Stored journal amount ('$1,234.50', '12') to an exact decimal; NULL when unreadable."""
    text = jvm_trim(_col(c))
    text = F.regexp_replace(F.regexp_replace(text, r"^\$", ""), ",", "")
    return F.when(text.rlike(_PLAIN_CENTS), text.try_cast(MONEY))


def currency_text(c) -> Column:
    """Bank currency text: '$1,234.50', with '-' in front of negative values."""
    value = _col(c)
    body = F.concat(F.lit("$"), F.format_number(F.abs(value), 2))
    return F.when(value < 0, F.concat(F.lit("-"), body)).otherwise(body)


def signed_journal_amount(kind, amount) -> Column:
    """+amount for credit types, -amount for every other transaction type."""
    return F.when(_col(kind).isin(*CREDIT_TYPES), _col(amount)).otherwise(-_col(amount))
