"""Login audit jobs for both services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import logins
from tally.sources import store
from tally.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "login_attempts"), read_table(spark, data_dir, "users"),
            read_table(spark, data_dir, "holders"))


def verify_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct attempt of either service marked ok or not, with the matched user."""
    return logins.verify_logins(*_inputs(spark, data_dir))


def login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every third consecutive failure of a client, with the time its lock ends."""
    return logins.login_lockouts(*_inputs(spark, data_dir))


def guessed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins right after three or more failures in a row, whose secret may have been guessed."""
    return logins.guessed_logins(*_inputs(spark, data_dir))


def daily_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins per service and calendar day."""
    return logins.daily_logins(logins.verify_logins(*_inputs(spark, data_dir)))


def _audit(spark: SparkSession, data_dir: str, service: str, out_dir: str | None) -> DataFrame:
    audited = logins.audit_service(*_inputs(spark, data_dir), service=service)
    folder = store.output_folder(spark, f"{service}_login_audit", out_dir)
    saved = store.save(audited, folder, "audited_attempts")
    store.save(saved.where(F.col("locked_until").isNotNull()), folder, "lockouts")
    return saved


def news_login_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit news logins; stores the audited attempts and the lockouts."""
    return _audit(spark, data_dir, "news", out_dir)


def bank_login_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit bank logins with the bank's exact rule; stores attempts and lockouts."""
    return _audit(spark, data_dir, "bank", out_dir)
