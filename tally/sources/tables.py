"""Input tables, one Parquet file or folder per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the news service and of the bank, as stored.
NEWS_TABLES = ("users", "saved_words", "articles", "search_terms", "search_responses",
               "login_attempts", "user_commands")
BANK_TABLES = ("holders", "accounts", "money_requests", "account_commands", "ledger_entries",
               "balance_updates")

SCHEMAS = {
    "users": "user_id bigint, username string, password_hash string, admin boolean, deleted boolean",
    "saved_words": "word_id bigint, user_id bigint, word string, hit_count bigint",
    "articles": "doc_id bigint, text string, published date",
    "search_terms": "term string",
    "search_responses": "seq bigint, ts timestamp_ntz, user_id bigint, term string, save boolean, body string",
    "login_attempts": "seq bigint, ts timestamp_ntz, client_id bigint, service string, username string, secret string",
    "user_commands": ("seq bigint, ts timestamp_ntz, actor_id bigint, command string, username string, "
                      "secret string, new_secret string, admin boolean"),
    "holders": "user_id bigint, username string, password_hash string, name string",
    "accounts": "user_id bigint, account_number bigint, balance decimal(18,2)",
    "money_requests": "seq bigint, ts timestamp_ntz, user_id bigint, kind string, amount string, to_account string",
    "account_commands": ("seq bigint, ts timestamp_ntz, command string, username string, secret string, "
                         "name string, balance decimal(18,2)"),
    "ledger_entries": "entry_id bigint, user_id bigint, transaction_type string, amount string, time timestamp_ntz",
    "balance_updates": "seq bigint, user_id bigint, balance decimal(18,2)",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name``: ``<data_dir>/<name>.parquet`` or ``<data_dir>/<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
