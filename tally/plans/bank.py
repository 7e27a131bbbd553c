"""Bank jobs: accounts, settlement of money requests, journals and statements."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import accounts, journal, ledger, replay
from tally.sources import catalog, store
from tally.sources.tables import read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---- accounts ----

def balance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder with its account number and balance."""
    return accounts.balance_view(_table(spark, data_dir, "holders"), _table(spark, data_dir, "accounts"))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder's balance as a number and as currency text."""
    return accounts.account_balances(_table(spark, data_dir, "holders"), _table(spark, data_dir, "accounts"))


def balance_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each balance command answered with the named holder's balance."""
    return accounts.balance_inquiries(_table(spark, data_dir, "account_commands"),
                                      _table(spark, data_dir, "holders"), _table(spark, data_dir, "accounts"))


def resolve_command_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account command's holder id and account number, with miss sentinels."""
    return accounts.resolve_command_users(_table(spark, data_dir, "account_commands"),
                                          _table(spark, data_dir, "holders"), _table(spark, data_dir, "accounts"))


def resolve_transfer_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transfer's receiving account resolved to its owner's username."""
    return accounts.resolve_transfer_receivers(_table(spark, data_dir, "money_requests"),
                                               _table(spark, data_dir, "holders"), _table(spark, data_dir, "accounts"))


def account_holder_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders without accounts and accounts without holders."""
    return accounts.account_holder_mismatches(_table(spark, data_dir, "holders"), _table(spark, data_dir, "accounts"))


def holder_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank usernames shared by several holders, exactly or up to case."""
    return accounts.holder_name_clashes(_table(spark, data_dir, "holders"))


def account_command_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Apply opens and closes; stores the new holders and accounts and publishes them
    to the bank's relational database when one is given (``jdbc_url``) or configured
    (``spark.tally.jdbc.url``). The journal is not touched, so closed accounts keep
    their history."""
    from tally.sources import jdbc

    if jdbc_url is None:
        jdbc_url, configured = jdbc.configured_database(spark)
        jdbc_properties = jdbc_properties or configured

    statuses, holders, accts = accounts.open_close_batch(
        _table(spark, data_dir, "account_commands"), _table(spark, data_dir, "holders"),
        _table(spark, data_dir, "accounts"))
    folder = store.output_folder(spark, "account_command_batch", out_dir)
    saved = store.save(statuses, folder, "statuses")
    new_holders = store.save(holders, folder, "holders")
    new_accounts = store.save(accts, folder, "accounts")
    if jdbc_url:
        props = jdbc_properties or {}
        jdbc.publish_changes(new_holders, jdbc_url, "holders", "user_id", props)
        jdbc.publish_changes(new_accounts, jdbc_url, "accounts", "user_id", props)
    return saved


# ---- money requests and settlement ----

def clean_money_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed requests with a problem flag; flagged rows are also stored in quarantine."""
    cleaned = ledger.clean_requests(_table(spark, data_dir, "money_requests"))
    folder = store.output_folder(spark, "clean_money_requests", out_dir)
    saved = store.save(cleaned, folder, "requests")
    store.save(saved.where(F.col("problem").isNotNull()), folder, "quarantine")
    return saved


def _settle(spark: SparkSession, data_dir: str) -> ledger.Settlement:
    return ledger.settle_requests(_table(spark, data_dir, "money_requests"), _table(spark, data_dir, "accounts"))


def settle_and_store(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     journal_table: str | None = None, monthly_journal: str | None = None) -> dict[str, DataFrame]:
    """Settle all requests and store statuses, quarantine, closing balances and journal.

    A rerun into the same ``out_dir`` overwrites its own outputs, so nothing is posted
    twice. With ``journal_table`` (a catalog table) the journal rows are also appended
    there. With ``monthly_journal`` they replace their months of that table, which is right for
    requests that cover whole months, and safe to repeat.
    """
    settlement = _settle(spark, data_dir)
    folder = store.output_folder(spark, "settle_money_requests", out_dir)
    # Statuses and journal both need the settled requests, which take a join of all requests.
    settlement = replace(settlement, requests=store.save(settlement.requests, folder, "requests"))
    statuses = store.save(ledger.settlement_statuses(settlement), folder, "statuses")
    store.save(statuses.where(F.col("status") == "invalid"), folder, "quarantine")
    balances = store.save(ledger.set_balances(_table(spark, data_dir, "accounts"),
                                              settlement.balances.withColumn("seq", F.lit(0))), folder, "accounts")
    entries = store.save(ledger.journal_entries(settlement), folder, "journal")
    if journal_table:
        catalog.append_rows(entries, journal_table)
    if monthly_journal:
        catalog.replace_months(entries, monthly_journal)
    return {"statuses": statuses, "accounts": balances, "journal": entries}


def settle_money_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every request after serial-order settlement."""
    return settle_and_store(spark, data_dir, out_dir)["statuses"]


def closing_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every account's balance after settlement; stored as the new accounts table."""
    return settle_and_store(spark, data_dir, out_dir)["accounts"]


def journal_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The journal rows of accepted requests; stored as the appended journal."""
    return settle_and_store(spark, data_dir, out_dir)["journal"]


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and amounts per kind and settlement status, for watching refusals."""
    return ledger.status_summary(_settle(spark, data_dir))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and refused requests per account, month and kind after settlement."""
    return ledger.account_activity(_settle(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening + credits - debits against the settled closing balance, per account."""
    return ledger.reconcile(_settle(spark, data_dir), _table(spark, data_dir, "accounts"))


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's credits, debits and balance for every day on which money moved."""
    return ledger.daily_balances(ledger.journal_entries(_settle(spark, data_dir)), _table(spark, data_dir, "accounts"))


def set_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Accounts with the latest of each user's balance updates; stored as the new accounts table.

    With ``database``, accounts are those of the catalog table there, which the new ones replace.
    """
    before = catalog.scan_table(spark, f"{database}.accounts") if database else _table(spark, data_dir, "accounts")
    updated = ledger.set_balances(before, _table(spark, data_dir, "balance_updates"))
    saved = store.save(updated, store.output_folder(spark, "set_balances", out_dir), "accounts")
    if database:
        catalog.replace_table(saved, f"{database}.accounts")
    return saved


def bank_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None, journal_table: str | None = None) -> DataFrame:
    """Every account that ever existed, after all openings, closures and money requests in order of time.

    Stores the holders and accounts still open and the journal of all accounts, closed
    ones included. With ``journal_table`` (a catalog table) the journal rows are also
    appended there.
    """
    folder = store.output_folder(spark, "bank_replay", out_dir)
    before = _table(spark, data_dir, "accounts")
    holders = store.save(replay.holder_lives(_table(spark, data_dir, "account_commands"), _table(spark, data_dir, "holders"), before),
                         folder, "holder_history")
    lives = store.save(replay.account_lives(holders, before), folder, "account_openings")
    settled = replay.settle_history(_table(spark, data_dir, "money_requests"), lives)
    final = store.save(lives.drop("balance").join(settled.balances.select("user_id", "balance"), "user_id"), folder, "account_history")
    store.save(holders.where("closed IS NULL").select("user_id", "username", "password_hash", "name"), folder, "holders")
    store.save(final.where("closed IS NULL").select("user_id", "account_number", "balance"), folder, "accounts")
    entries = store.save(ledger.journal_entries(settled), folder, "journal")
    if journal_table:
        catalog.append_rows(entries, journal_table)
    return final.select("user_id", "account_number", "opened", "closed", "balance")


def monthly_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly entries and volume of the settled journal per transaction type."""
    return ledger.monthly_totals(ledger.journal_entries(_settle(spark, data_dir)))


def settled_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's settled journal numbered from 1 with signed amounts."""
    return journal.settled_statements(ledger.journal_entries(_settle(spark, data_dir)))


def export_journal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settled journal with amounts in the bank's currency text."""
    return journal.export_journal_text(ledger.journal_entries(_settle(spark, data_dir)))


def apply_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances after every valid deposit."""
    return ledger.apply_deposits(_table(spark, data_dir, "money_requests"), _table(spark, data_dir, "accounts"))


def apply_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances after deposits and guarded withdrawals in order, with refusals."""
    return ledger.apply_withdrawals(_table(spark, data_dir, "money_requests"), _table(spark, data_dir, "accounts"))


def post_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances after posting approved transfers without a funds check."""
    return ledger.post_transfers(_table(spark, data_dir, "money_requests"), _table(spark, data_dir, "accounts"))


# ---- legacy journal ----

def import_legacy_journal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy journal with exact amounts; unreadable rows are stored in quarantine."""
    imported = journal.import_legacy_journal(_table(spark, data_dir, "ledger_entries"))
    folder = store.output_folder(spark, "import_legacy_journal", out_dir)
    saved = store.save(imported, folder, "journal")
    store.save(saved.where(~F.col("parsed")), folder, "quarantine")
    return saved


def legacy_journal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals of the legacy journal."""
    return journal.legacy_journal_totals(_table(spark, data_dir, "ledger_entries"))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's legacy history numbered from 1."""
    return journal.legacy_statement(_table(spark, data_dir, "ledger_entries"))


def statement_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history command answered with the holder's numbered legacy statement."""
    return journal.statement_requests(_table(spark, data_dir, "account_commands"),
                                      _table(spark, data_dir, "holders"), _table(spark, data_dir, "ledger_entries"))


# ---- relational database ----

ACCOUNTS_JDBC_SCHEMA = "user_id BIGINT, account_number BIGINT, balance DECIMAL(18,2)"


def import_accounts_jdbc(spark: SparkSession, url: str, properties: dict[str, str], table: str = "accounts",
                         num_partitions: int | None = None) -> DataFrame:
    """Load the bank's accounts from a relational database in parallel user_id ranges."""
    from tally.sources import jdbc

    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    loaded = jdbc.read_jdbc(spark, url, table, "user_id", n, properties, schema=ACCOUNTS_JDBC_SCHEMA)
    return loaded.select(F.col("user_id").cast("bigint"), F.col("account_number").cast("bigint"),
                         F.col("balance").cast("decimal(18,2)"))


def publish_holders_jdbc(spark: SparkSession, data_dir: str, url: str, properties: dict[str, str],
                         table: str = "balance_view", num_partitions: int | None = None) -> DataFrame:
    """Bring the database's balance view up to date with holders joined to accounts, then read it back.

    Only rows that differ are changed, in one transaction. Write errors propagate; nothing is reported as published unless the write succeeded.
    """
    from tally.sources import jdbc

    view = balance_view(spark, data_dir)
    jdbc.publish_changes(view, url, table, "user_id", properties)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = jdbc.read_jdbc(spark, url, table, "user_id", n, properties,
                          schema="user_id BIGINT, account_number BIGINT, balance DECIMAL(18,2)")
    return back.select(F.col("user_id").cast("bigint"), "username", "name",
                       F.col("account_number").cast("bigint"), F.col("balance").cast("decimal(18,2)"))
