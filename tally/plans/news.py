"""News service jobs: saved words, term relevancy, search replies and the directory."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import norm_name, jvm_trim
from tally.operators import directory, phrases, relevancy, replies, words
from tally.operators.ordinals import first_rows
from tally.sources import catalog, store
from tally.sources.tables import read_table


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_words")


# ---- saved-word listings (the trend, all-words and saved-words views) ----

def trend_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved row with user and hit count, numbered highest count first."""
    return words.trend_words(_words(spark, data_dir))


def trend_words_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend view's printed page: the top 20 saved rows with their users."""
    return words.top_words_page(_words(spark, data_dir), with_users=True)


def all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The administrator's listing of every saved row, highest hit count first."""
    return words.all_words(_words(spark, data_dir))


def top_words_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-words listing's printed page: the top 20 saved rows."""
    return words.top_words_page(_words(spark, data_dir))


def user_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's own saved rows, numbered per user, highest hit count first."""
    return words.user_word_lists(_words(spark, data_dir))


def distinct_user_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct (word, hit_count) pairs."""
    return words.distinct_user_words(_words(spark, data_dir))


def user_word_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most and least common saved words, ties kept."""
    return words.user_word_extremes(_words(spark, data_dir))


def global_word_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most and least common saved words overall, ties kept."""
    return words.global_word_extremes(_words(spark, data_dir))


def query_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves and savers per word with the most and least saved flagged."""
    return words.query_frequency(_words(spark, data_dir))


def approx_query_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves and an estimated number of distinct savers per word."""
    return words.approx_query_frequency(_words(spark, data_dir))


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the same users save, to suggest related searches."""
    return words.related_words(_words(spark, data_dir))


def saved_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rows per active user, zero included."""
    return words.saved_word_counts(_words(spark, data_dir), read_table(spark, data_dir, "users"))


def orphan_saved_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rows of deleted, unmarked or unknown users, with the reason."""
    return words.orphan_saved_words(_words(spark, data_dir), read_table(spark, data_dir, "users"))


def saved_words_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each view_words command with the first printed page its actor may see.

    A non-admin sees its own rows; an admin sees one user's rows (named) or all rows.
    Pages are built once per scope and joined to the commands on the scope key, so
    busy users and the all-rows page are computed once however often they are asked for.
    """
    users = read_table(spark, data_dir, "users")
    saved = _words(spark, data_dir)
    commands = read_table(spark, data_dir, "user_commands").where(F.col("command") == "view_words")
    active = users.where(F.col("deleted") == F.lit(False))
    actors = active.select(F.col("user_id").alias("actor_id"),
                           F.coalesce(F.col("admin"), F.lit(False)).alias("_admin"))
    named = active.groupBy(jvm_trim("username").alias("_name")).agg(F.max("user_id").alias("_named_id"))
    asks = (commands.select("seq", "actor_id", norm_name("username").alias("_name"))
            .join(actors, "actor_id").join(named, "_name", "left"))
    scope_user = F.when(~F.col("_admin"), F.col("actor_id")).otherwise(F.col("_named_id"))
    everyone = F.col("_admin") & F.col("_name").isNull()
    asks = asks.select("seq", scope_user.alias("scope_user"), everyone.alias("everyone"))

    order = words.listing_order()
    cols = ["position", "word_id", "user_id", "word", "hit_count"]
    # A rank filter on a window becomes a WindowGroupLimit: every task keeps at most a
    # page per user before the shuffle, so a very active user stays cheap.
    per_user = saved.withColumn("position", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    per_user = per_user.where(F.col("position") <= words.PAGE_SIZE).select(
        F.col("user_id").alias("scope_user"), *cols)
    # The all-rows page has at most PAGE_SIZE rows, so it is always broadcast: however
    # many commands ask for everything, none of them is shuffled to one task.
    everything = F.broadcast(first_rows(saved, order, words.PAGE_SIZE).select(F.lit(True).alias("everyone"), *cols))
    by_user = asks.where(~F.col("everyone") & F.col("scope_user").isNotNull()).join(per_user, "scope_user")
    all_rows = asks.where(F.col("everyone")).join(everything, "everyone")
    out_cols = ["seq", F.col("position").cast("int").alias("position"), "word_id", "user_id", "word", "hit_count"]
    return by_user.select(*out_cols).unionByName(all_rows.select(*out_cols))


# ---- relevancy ----

def term_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles containing each search term, zero included."""
    return relevancy.term_relevancy(read_table(spark, data_dir, "articles"),
                                    read_table(spark, data_dir, "search_terms"))


def monthly_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles containing each search term, per publication month."""
    return relevancy.monthly_relevancy(read_table(spark, data_dir, "articles"),
                                       read_table(spark, data_dir, "search_terms"))


def yearly_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles containing each search term, per publication year."""
    return relevancy.yearly_relevancy(read_table(spark, data_dir, "articles"),
                                      read_table(spark, data_dir, "search_terms"))


def relevancy_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Articles per word and month for the whole corpus, stored for lookups by word."""
    index = relevancy.relevancy_index(read_table(spark, data_dir, "articles"))
    return store.save(index, store.output_folder(spark, "relevancy_index", out_dir), "relevancy_index")


def saved_word_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct saved word scored against the corpus in one scan."""
    return relevancy.saved_word_relevancy(_words(spark, data_dir), read_table(spark, data_dir, "articles"))


def word_hit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved word's latest saved hit count next to its current corpus count."""
    return relevancy.word_hit_drift(_words(spark, data_dir), read_table(spark, data_dir, "articles"))


# ---- stored search replies ----

def search_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, hit count and error code of each stored reply."""
    parsed = replies.parse_replies(read_table(spark, data_dir, "search_responses"))
    return parsed.select("seq", "user_id", "term", "status", "hit_count", "error_code")


def phrase_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where every word stands in every article; stored sorted by word, for ``phrases.count_terms``."""
    index = phrases.index_positions(read_table(spark, data_dir, "articles"))
    return store.save(phrases.store_order(index), store.output_folder(spark, "phrase_index", out_dir), "index")


def month_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words most typical of each month's articles."""
    return relevancy.month_keywords(read_table(spark, data_dir, "articles"))


def search_reply_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies and saved replies per (status, error code)."""
    return replies.reply_status_counts(read_table(spark, data_dir, "search_responses"))


def latest_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest usable hit count per typed term."""
    return replies.latest_term_hits(read_table(spark, data_dir, "search_responses"))


def search_and_save_words(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn stored replies into saved words and append them to saved_words.

    Stores ``saved_words`` (old rows plus the new ones) and returns the new rows.
    """
    saved = _words(spark, data_dir)
    new_rows = replies.save_search_results(read_table(spark, data_dir, "search_responses"),
                                           read_table(spark, data_dir, "users"), saved)
    folder = store.output_folder(spark, "search_and_save_words", out_dir)
    added = store.save(new_rows, folder, "added")
    store.save(saved.unionByName(added.drop("seq")), folder, "saved_words")
    return added


# ---- directory ----

def directory_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded names held by more than one active user."""
    return directory.directory_name_clashes(read_table(spark, data_dir, "users"))


def _directory_job(spark: SparkSession, data_dir: str, out_dir: str | None, job: str, operator, database: str | None) -> DataFrame:
    """Run ``operator`` on the users and the command log; store its statuses and the new users.

    With ``database``, users are those of the catalog table there, which the new ones replace.
    """
    users = catalog.scan_table(spark, f"{database}.users") if database else read_table(spark, data_dir, "users")
    commands = read_table(spark, data_dir, "user_commands")
    statuses, rewritten = operator(users, commands)
    folder = store.output_folder(spark, job, out_dir)
    saved = store.save(statuses, folder, "statuses")
    changed = store.save(rewritten.select(*directory.USER_COLUMNS), folder, "users")
    if database:
        catalog.replace_table(changed, f"{database}.users")
    return saved


def register_users(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Apply registrations; stores the users table with the new users appended."""

    def op(users, commands):
        statuses, new_users = directory.register_users(users, commands)
        return statuses, users.select(*directory.USER_COLUMNS).unionByName(new_users)

    return _directory_job(spark, data_dir, out_dir, "register_users", op, database)


def soft_delete_users(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Apply deletions as soft deletes; saved words are untouched."""
    return _directory_job(spark, data_dir, out_dir, "soft_delete_users", directory.soft_delete_users, database)


def change_passwords(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Apply password changes of users who give their current secret."""
    return _directory_job(spark, data_dir, out_dir, "change_passwords", directory.change_passwords, database)


def rename_users(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Apply username changes."""
    return _directory_job(spark, data_dir, out_dir, "rename_users", directory.rename_users, database)


def directory_command_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Apply one mixed batch of directory commands; returns a status per command."""
    return _directory_job(spark, data_dir, out_dir, "directory_command_batch", directory.apply_command_batch, database)


def news_bootstrap(spark: SparkSession, data_dir: str, root_secret: str | None = None,
                   database: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Start the news service and return its active directory.

    Creates the database (by default one named after ``data_dir``) with its users
    and saved_words tables if absent, loads the given users into an empty users
    table, appends a root admin when no user is active, and returns the active
    users. A rerun finds the tables in place and adds nothing. ``root_secret`` is
    the root's password; without one a random secret is drawn, so a new root must
    set its password before it can log in.
    """
    if database is None:
        database = "news_" + hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    folder = store.output_folder(spark, "news_bootstrap", out_dir)
    catalog.create_tables(spark, database, location=f"{folder}/{database}.db")
    table = f"{database}.users"
    if catalog.scan_table(spark, table).limit(1).count() == 0:
        catalog.append_rows(read_table(spark, data_dir, "users"), table)
    users = catalog.scan_table(spark, table)
    secret = root_secret if root_secret is not None else secrets.token_urlsafe(24)
    root = directory.root_admin_row(users, hashlib.sha256(secret.strip().encode("utf-8")).hexdigest())
    root = root.checkpoint(eager=True)
    if root.limit(1).count() > 0:
        catalog.append_rows(root, table)
    return directory.active_directory(catalog.scan_table(spark, table))
