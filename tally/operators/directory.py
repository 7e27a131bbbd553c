"""The news service's user directory: bootstrap, registrations and changes in bulk.

Commands arrive as rows of ``user_commands``. Every batch is judged against the
directory as it was before the batch; among valid commands for the same target,
the lowest ``seq`` wins and the rest are reported as ``conflict``. Each operator
returns the per-command statuses and the rewritten directory, both as DataFrames;
storing them is the caller's choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.text import digest, jvm_trim, norm_name
from tally.operators.ordinals import assign_ids

USER_COLUMNS = ["user_id", "username", "password_hash", "admin", "deleted"]


def _active(users: DataFrame) -> DataFrame:
    return users.where(F.col("deleted") == F.lit(False))


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.distinct().withColumn(name, F.lit(True))


def _first_wins(judged: DataFrame, target: Column | str, status: str = "_status") -> DataFrame:
    """Settle conflicts: among rows still without a status, the lowest seq per target passes."""
    target = F.col(target) if isinstance(target, str) else target
    first = (judged.where(F.col(status).isNull()).groupBy(target.alias("_target"))
             .agg(F.min("seq").alias("_first")))
    joined = judged.join(first, target.eqNullSafe(F.col("_target")), "left")
    decided = F.when(F.col(status).isNotNull(), F.col(status)).when(
        F.col("seq") == F.col("_first"), F.lit(None)).otherwise(F.lit("conflict"))
    return joined.withColumn(status, decided).drop("_target", "_first")


def active_directory(users: DataFrame) -> DataFrame:
    """Active users (``deleted`` false) with trimmed name and digest; NULL admin reads false."""
    return _active(users).select(
        "user_id", jvm_trim("username").alias("username"), jvm_trim("password_hash").alias("password_hash"),
        F.coalesce(F.col("admin"), F.lit(False)).alias("admin"))


def root_admin_row(users: DataFrame, password_hash: str) -> DataFrame:
    """A one-row 'root' admin when no user is active, otherwise no rows.

    Its id follows the largest user_id (1 for an empty table).
    """
    stats = users.agg(F.count(F.when(F.col("deleted") == F.lit(False), 1)).alias("active"),
                      F.coalesce(F.max("user_id"), F.lit(0)).alias("top"))
    return stats.where(F.col("active") == 0).select(
        (F.col("top") + 1).alias("user_id"), F.lit("root").alias("username"),
        F.lit(password_hash).alias("password_hash"), F.lit(True).alias("admin"), F.lit(False).alias("deleted"))


def seed_root_admin(users: DataFrame, password_hash: str) -> DataFrame:
    """``users`` plus a root admin when no user is active; otherwise unchanged."""
    return users.select(*USER_COLUMNS).unionByName(root_admin_row(users, password_hash))


def _commands(commands: DataFrame, name: str) -> DataFrame:
    return commands.where(F.col("command") == name)


def register_users(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registrations: (statuses, new users). Statuses: invalid, not_allowed, name_taken,
    conflict, ok; ok commands get ids after the largest existing user_id in seq order."""
    active = _active(users)
    admins = _flag(active.where(F.col("admin") == F.lit(True)).select(F.col("user_id").alias("actor_id")), "_is_admin")
    taken = _flag(active.select(jvm_trim("username").alias("name")), "_taken")
    regs = _commands(commands, "register").select(
        "seq", "actor_id", norm_name("username").alias("name"), "secret", "admin")
    judged = regs.join(admins, "actor_id", "left").join(taken, "name", "left")
    status = (F.when(F.col("name").isNull() | (F.col("name") == "") | F.col("secret").isNull(), F.lit("invalid"))
              .when((F.col("admin") == F.lit(True)) & F.col("_is_admin").isNull(), F.lit("not_allowed"))
              .when(F.col("_taken"), F.lit("name_taken")))
    judged = _first_wins(judged.withColumn("_status", status), "name")
    judged = judged.withColumn("_status", F.coalesce("_status", F.lit("ok")))
    ok = assign_ids(judged.where(F.col("_status") == "ok"), users.select("user_id"), [F.col("seq").asc()], "user_id")
    refused = judged.where(F.col("_status") != "ok").withColumn("user_id", F.lit(None).cast("bigint"))
    cols = ["seq", F.col("name").alias("username"), F.col("_status").alias("status"), "user_id"]
    statuses = ok.select(*cols).unionByName(refused.select(*cols))
    new_users = ok.select("user_id", F.col("name").alias("username"), digest(jvm_trim("secret")).alias("password_hash"),
                          F.coalesce(F.col("admin"), F.lit(False)).alias("admin"), F.lit(False).alias("deleted"))
    return statuses, new_users


def soft_delete_users(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deletions: (statuses, rewritten users). Statuses: not_allowed, unknown_user, self,
    conflict, ok; ok targets get ``deleted`` true and every other row is unchanged."""
    active = _active(users)
    admins = _flag(active.where(F.col("admin") == F.lit(True)).select(F.col("user_id").alias("actor_id")), "_is_admin")
    targets = (active.groupBy(jvm_trim("username").alias("name")).agg(F.max("user_id").alias("target_id")))
    dels = _commands(commands, "delete").select("seq", "actor_id", norm_name("username").alias("name"))
    judged = dels.join(admins, "actor_id", "left").join(targets, "name", "left")
    status = (F.when(F.col("_is_admin").isNull(), F.lit("not_allowed"))
              .when(F.col("target_id").isNull(), F.lit("unknown_user"))
              .when(F.col("target_id") == F.col("actor_id"), F.lit("self")))
    judged = _first_wins(judged.withColumn("_status", status), "target_id")
    statuses = judged.select("seq", F.coalesce("_status", F.lit("ok")).alias("status"), "target_id")
    hit = _flag(statuses.where(F.col("status") == "ok").select(F.col("target_id").alias("user_id")), "_hit")
    rewritten = users.join(hit, "user_id", "left").select(
        "user_id", "username", "password_hash", "admin",
        F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("deleted")).alias("deleted"))
    return statuses, rewritten


def _actor_judgement(users: DataFrame, commands: DataFrame, name: str) -> DataFrame:
    actors = _active(users).select(F.col("user_id").alias("actor_id"),
                                   jvm_trim("password_hash").alias("_stored"), F.lit(True).alias("_known"))
    return _commands(commands, name).join(actors, "actor_id", "left")


def change_passwords(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Password changes: (statuses, rewritten users). Statuses: unknown_user,
    wrong_secret, invalid, conflict, ok; ok actors get the digest of the new secret."""
    judged = _actor_judgement(users, commands, "change_password")
    given = digest(jvm_trim("secret"))
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_user"))
              .when(F.col("secret").isNull() | (given != F.col("_stored")), F.lit("wrong_secret"))
              .when(F.col("new_secret").isNull(), F.lit("invalid")))
    judged = _first_wins(judged.withColumn("_status", status), "actor_id")
    status_col = F.coalesce("_status", F.lit("ok"))
    statuses = judged.select(
        "seq", F.col("actor_id").alias("user_id"), status_col.alias("status"),
        F.when(status_col == "ok", digest(jvm_trim("new_secret"))).alias("password_hash"))
    changed = statuses.where(F.col("status") == "ok").select("user_id", F.col("password_hash").alias("_new"))
    rewritten = users.join(changed, "user_id", "left").select(
        "user_id", "username", F.coalesce("_new", "password_hash").alias("password_hash"), "admin", "deleted")
    return statuses, rewritten


def rename_users(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renames: (statuses, rewritten users). Statuses: unknown_user, wrong_secret,
    invalid, name_taken, conflict (per actor, then per new name), ok."""
    taken = _flag(_active(users).select(jvm_trim("username").alias("name")), "_taken")
    judged = (_actor_judgement(users, commands, "rename")
              .withColumn("name", norm_name("username")).join(taken, "name", "left"))
    given = digest(jvm_trim("secret"))
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_user"))
              .when(F.col("secret").isNull() | (given != F.col("_stored")), F.lit("wrong_secret"))
              .when(F.col("name").isNull() | (F.col("name") == ""), F.lit("invalid"))
              .when(F.col("_taken"), F.lit("name_taken")))
    judged = _first_wins(judged.withColumn("_status", status), "actor_id")
    judged = _first_wins(judged, "name")
    statuses = judged.select("seq", F.col("actor_id").alias("user_id"),
                             F.coalesce("_status", F.lit("ok")).alias("status"), F.col("name").alias("username"))
    renamed = statuses.where(F.col("status") == "ok").select("user_id", F.col("username").alias("_new"))
    rewritten = users.join(renamed, "user_id", "left").select(
        "user_id", F.coalesce("_new", "username").alias("username"), "password_hash", "admin", "deleted")
    return statuses, rewritten


def apply_command_batch(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One mixed batch of register, delete, change_password and rename commands.

    Every command is judged against the directory before the batch, by the rules of
    its own kind. If a registration and a rename would take the same free name, the one
    with the lower seq gets it and the other is a conflict (a new id given to it stays
    unused). Returns (statuses, rewritten users): statuses has one row per
    command with seq, command, status and the user concerned (the new id, the
    deleted target, or the acting user); other commands are reported 'ignored'.
    """
    reg, new_users = register_users(users, commands)
    dele, _ = soft_delete_users(users, commands)
    pwd, _ = change_passwords(users, commands)
    ren, _ = rename_users(users, commands)
    taken = lambda some, name: some.where(F.col("status") == "ok").select(F.col("username").alias("_taken"), F.col("seq").alias(name))
    both = taken(reg, "_registered").join(taken(ren, "_renamed"), "_taken")
    late = both.select(F.greatest("_registered", "_renamed").alias("seq"), F.lit(True).alias("_late"))
    lose = lambda some: (some.join(late, "seq", "left")
                         .withColumn("status", F.when(F.col("_late"), F.lit("conflict")).otherwise(F.col("status"))).drop("_late"))
    reg, ren = lose(reg).withColumn("user_id", F.when(F.col("status") == "ok", F.col("user_id"))), lose(ren)
    new_users = new_users.join(reg.where(F.col("status") == "ok").select("user_id"), "user_id", "left_semi").select(*USER_COLUMNS)
    statuses = (reg.select("seq", F.lit("register").alias("command"), "status", "user_id")
                .unionByName(dele.select("seq", F.lit("delete").alias("command"), "status",
                                         F.col("target_id").alias("user_id")))
                .unionByName(pwd.select("seq", F.lit("change_password").alias("command"), "status", "user_id"))
                .unionByName(ren.select("seq", F.lit("rename").alias("command"), "status", "user_id")))
    handled = ("register", "delete", "change_password", "rename")
    others = commands.where(~F.col("command").isin(*handled)).select(
        "seq", "command", F.lit("ignored").alias("status"), F.lit(None).cast("bigint").alias("user_id"))
    statuses = statuses.unionByName(others)
    deleted = _flag(dele.where(F.col("status") == "ok").select(F.col("target_id").alias("user_id")), "_del")
    new_hash = pwd.where(F.col("status") == "ok").select("user_id", F.col("password_hash").alias("_hash"))
    new_name = ren.where(F.col("status") == "ok").select("user_id", F.col("username").alias("_name"))
    rewritten = (users.join(deleted, "user_id", "left").join(new_hash, "user_id", "left")
                 .join(new_name, "user_id", "left")
                 .select("user_id", F.coalesce("_name", "username").alias("username"),
                         F.coalesce("_hash", "password_hash").alias("password_hash"), "admin",
                         F.when(F.col("_del"), F.lit(True)).otherwise(F.col("deleted")).alias("deleted")))
    return statuses, rewritten.unionByName(new_users)


def directory_name_clashes(users: DataFrame) -> DataFrame:
    """Folded names (lower case, trimmed) held by two or more active users."""
    return (_active(users).groupBy(norm_name("username").alias("username"))
            .agg(F.count(F.lit(1)).alias("holders"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .where(F.col("holders") >= 2))
