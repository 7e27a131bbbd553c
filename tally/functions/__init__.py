"""Column expressions shared by the operators; all run inside the JVM."""

from tally.functions.text import digest, jvm_trim, norm_name, phrase_key, tokens
from tally.functions.money import (
    currency_text,
    parse_currency_text,
    parse_request_amount,
    parse_account_number,
    signed_journal_amount,
)

__all__ = [
    "digest", "jvm_trim", "norm_name", "phrase_key", "tokens",
    "currency_text", "parse_currency_text", "parse_request_amount", "parse_account_number",
    "signed_journal_amount",
]
