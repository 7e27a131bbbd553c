"""Lockouts, login rules and directory batches on hand-made rows.

Names and secrets below are made up for the tests.
"""

import datetime as dt
import hashlib
import random

from tally.operators import directory

USERS = "user_id bigint, username string, password_hash string, admin boolean, deleted boolean"
HOLDERS = "user_id bigint, username string, password_hash string, name string"
ATTEMPTS = "seq bigint, ts timestamp_ntz, client_id bigint, service string, username string, secret string"
COMMANDS = ("seq bigint, ts timestamp_ntz, actor_id bigint, command string, username string, secret string, "
            "new_secret string, admin boolean")
T0 = dt.datetime(2024, 3, 1)


def h(s):
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def _users(spark):
    return spark.createDataFrame([(1, "root", h("rootpw"), True, False), (2, "ann ", h("annpw") + " ", False, False),
                                  (3, "Bob", h("bobpw"), False, False), (4, "cy", h("cypw"), None, True),
                                  (5, "dee", h("deepw"), False, None)], USERS)


def _holders(spark):
    return spark.createDataFrame([(1, "Ann", h("Secret"), "Ann A"), (2, "ann", h("other"), None)], HOLDERS)


def test_registration_conflicts_and_ids(spark):
    commands = spark.createDataFrame([
        (10, T0, None, "register", " Ann2 ", "pw", None, None),
        (11, T0, None, "register", "ann2", "pw", None, None),
        (12, T0, 3, "register", "zed", "pw", None, True),
        (13, T0, 1, "register", "boss", "pw", None, True),
        (14, T0, None, "register", "ANN", "pw", None, None),
        (15, T0, None, "register", "cy", "pw", None, None),
        (16, T0, None, "register", "  ", "pw", None, None)], COMMANDS)
    statuses, new_users = directory.register_users(_users(spark), commands)
    got = {r.seq: (r.status, r.user_id) for r in statuses.collect()}
    assert got == {10: ("ok", 6), 11: ("conflict", None), 12: ("not_allowed", None), 13: ("ok", 7),
                   14: ("name_taken", None), 15: ("ok", 8), 16: ("invalid", None)}
    assert {r.username for r in new_users.collect()} == {"ann2", "boss", "cy"}


def test_seed_root_only_without_active_users(spark):
    lonely = spark.createDataFrame([(1, "old", "x", True, True)], USERS)
    seeded = directory.seed_root_admin(lonely, h("made-up-root-secret")).collect()
    assert {(r.user_id, r.username, r.admin, r.deleted) for r in seeded} == {(1, "old", True, True),
                                                                             (2, "root", True, False)}
    assert directory.seed_root_admin(_users(spark), "x").count() == 5


def test_delete_password_and_rename(spark):
    users = _users(spark)
    commands = spark.createDataFrame([
        (20, T0, 1, "delete", "bob", None, None, None),
        (21, T0, 2, "delete", "root", None, None, None),
        (22, T0, 1, "delete", "root", None, None, None),
        (23, T0, 1, "delete", "Bob ", None, None, None),
        (24, T0, 2, "change_password", None, "annpw", "new", None),
        (25, T0, 2, "change_password", None, "annpw", "newer", None),
        (26, T0, 3, "change_password", None, "wrong", "x", None),
        (27, T0, 3, "rename", "Ann", "bobpw", None, None),
        (28, T0, 3, "rename", "robert", "wrongpw", None, None),
        (29, T0, 3, "rename", "bobby", "bobpw", None, None)], COMMANDS)
    dels, after = directory.soft_delete_users(users, commands)
    assert {r.seq: r.status for r in dels.collect()} == {20: "unknown_user", 21: "not_allowed", 22: "self",
                                                          23: "unknown_user"}
    assert after.where("deleted").count() == 1
    pw, after = directory.change_passwords(users, commands)
    assert {r.seq: r.status for r in pw.collect()} == {24: "ok", 25: "conflict", 26: "wrong_secret"}
    assert after.where("user_id = 2").first().password_hash == h("new")
    ren, after = directory.rename_users(users, commands)
    assert {r.seq: r.status for r in ren.collect()} == {27: "name_taken", 28: "wrong_secret", 29: "ok"}
    renamed = after.where("user_id = 3").first()
    assert (renamed.username, renamed.password_hash) == ("bobby", h("bobpw"))
    assert after.where("user_id = 4").first().deleted is True


def test_a_registration_and_a_rename_cannot_take_the_same_name(spark):
    """Made-up users and secrets."""
    digest = hashlib.sha256(b"pw").hexdigest()
    users = spark.createDataFrame([(1, "ann", digest, False, False), (2, "bob", digest, False, False)], "user_id long, username string, password_hash string, admin boolean, deleted boolean")
    rows = [(1, 1, "rename", "eve", "pw"), (2, None, "register", "Eve", "x"), (3, None, "register", "zoe", "x"), (4, 2, "rename", "zoe", "pw"), (5, None, "register", "kim", "x")]
    commands = spark.createDataFrame([(*r, None, None) for r in rows], "seq long, actor_id long, command string, username string, secret string, new_secret string, admin boolean")
    statuses, after = directory.apply_command_batch(users, commands)
    assert {r["seq"]: r["status"] for r in statuses.collect()} == {1: "ok", 2: "conflict", 3: "ok", 4: "conflict", 5: "ok"}
    assert sorted(r["username"] for r in after.collect()) == ["bob", "eve", "kim", "zoe"]
