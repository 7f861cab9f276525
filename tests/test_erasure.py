"""Erased users leave no trace in users, reviews and tips."""

from __future__ import annotations

import re

from bizlens.plans import erasure
from bizlens.sources.raw import read_raw
from bizlens.workspace import Workspace


def test_users_without_name_are_erased(spark, sf001):
    tables = {name: read_raw(spark, sf001, name) for name in erasure.TABLES}
    before = {name: df.collect() for name, df in tables.items()}
    gone = {r.user_id for r in before["users"] if not r.name.strip()}
    assert gone
    ws = Workspace.fresh(spark)
    erasure.store_tables(tables, ws.table)
    report = erasure.erase_users(spark, ws.table, erasure.users_without_name(tables["users"])).collect()

    def cleaned(friends):
        entries = [x.strip() for x in (friends or "").split(",")]
        return friends if not gone & set(entries) else ", ".join(x for x in entries if x and x not in gone) or "None"

    want = {name: [r.asDict() for r in rows if r.user_id not in gone] for name, rows in before.items()}
    changed = sum(cleaned(r["friends"]) != r["friends"] for r in want["users"])
    want["users"] = [{**r, "friends": cleaned(r["friends"])} for r in want["users"]]
    for name, rows in want.items():
        assert sorted(map(repr, (r.asDict() for r in spark.table(ws.table(name)).drop("user_part").collect()))) == sorted(map(repr, rows))
    assert {tuple(r) for r in report} == {(name, len(before[name]) - len(rows), changed if name == "users" else 0, len(rows)) for name, rows in want.items()}

    files = {name: spark.table(ws.table(name)).inputFiles() for name in erasure.TABLES}
    again = erasure.erase_users(spark, ws.table, erasure.users_without_name(tables["users"])).collect()
    assert {tuple(r) for r in again} == {(name, 0, 0, len(rows)) for name, rows in want.items()}
    assert {name: spark.table(ws.table(name)).inputFiles() for name in erasure.TABLES} == files


def test_only_partitions_with_erased_users_are_rewritten(spark):
    # Made-up users: one has only an erased friend, one an unusual list without erased ones.
    users = spark.createDataFrame([("a", "A", "b , c,b"), ("d", "D", "b"), ("e", "E", " x,,y"), ("b", " ", "a"), ("f", "F", None)], "user_id string, name string, friends string")
    notes = spark.createDataFrame([(x, x) for x in "abdef"], "user_id string, text string")
    ws = Workspace.fresh(spark)
    erasure.store_tables({"users": users, "review": notes, "tip": notes.where("user_id = 'b'")}, ws.table)
    files = set(spark.table(ws.table("review")).inputFiles())
    erasure.erase_users(spark, ws.table, spark.createDataFrame([("b",)], "user_id string"))
    assert {r.user_id: r.friends for r in spark.table(ws.table("users")).collect()} == {"a": "c", "d": "None", "e": " x,,y", "f": None}
    left = set(spark.table(ws.table("review")).inputFiles())
    assert left < files and all(re.search(r"user_part=\d+", name) for name in left)
    assert spark.table(ws.table("tip")).count() == 0
