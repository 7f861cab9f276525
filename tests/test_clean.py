"""Clean tables: nothing left to find fault with, and every row accounted for."""

from __future__ import annotations

from collections import Counter

import pytest

from bizlens.plans import clean
from bizlens.plans.quality import validate_tables
from bizlens.sources.raw import read_raw
from bizlens.specs import ENTITIES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_tables_have_no_violations(spark, data_dir, scratch, scale):
    tables = {name: read_raw(spark, f"{data_dir}/{scale}", name) for name in ENTITIES}
    report = {r.table_name: r for r in clean.build_clean_tables(tables, scratch).collect()}
    published = {name: clean.read_clean_table(spark, scratch, name) for name in ENTITIES}
    assert all(r.violations == 0 for r in validate_tables(published).collect())
    quarantine = {(r.table_name, r.reason): r["count"] for r in clean.read_clean_table(spark, scratch, "quarantine").groupBy("table_name", "reason").count().collect()}
    for name, row in report.items():
        assert row.rows_in == tables[name].count() == row.kept + sum(row[reason] for reason in clean.REASONS)
        assert row.kept == published[name].count()
        assert {reason: row[reason] for reason in clean.REASONS if row[reason]} == {reason: n for (table, reason), n in quarantine.items() if table == name}


def test_first_reason_counts_and_times_are_rewritten(spark, data_dir, scratch):
    # Made-up tips of one known user and business.
    tables = {name: read_raw(spark, f"{data_dir}/sf0.001", name).limit(0) for name in ENTITIES}
    tables["business"] = spark.createDataFrame([("b",)], "business_id string")
    tables["users"] = spark.createDataFrame([("u",)], "user_id string")
    tips = [("u", "b", "2020-01-01T10:00:00Z"), ("u", "b", "2020-01-01 10:00:00"), ("u", "b", "2020-02-30 10:00:00"), ("x", "y", "junk"), ("x", "b", "junk"), ("u", "b", None)]
    tables["tip"] = spark.createDataFrame(tips, "user_id string, business_id string, date string")
    row = next(r for r in clean.build_clean_tables(tables, scratch).collect() if r.table_name == "tip")
    assert tuple(row) == ("tip", 6, 2, 1, 1, 1, 1)
    assert {r.date for r in clean.read_clean_table(spark, scratch, "tip").collect()} == {"2020-01-01 10:00:00", None}


def test_a_broken_run_is_not_published(spark, data_dir, scratch):
    tables = {name: read_raw(spark, f"{data_dir}/sf0.001", name) for name in ENTITIES}
    clean.build_clean_tables(tables, scratch)
    before = clean.read_clean_table(spark, scratch, "tip").count()
    with pytest.raises(Exception, match="made up"):
        clean.build_clean_tables({**tables, "photo": tables["photo"].selectExpr("*", "raise_error('made up for the test') as x")}, scratch)
    assert clean.read_clean_table(spark, scratch, "tip").count() == before


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_whole_rows_are_shuffled_once(spark, data_dir):
    # Made-up tips: a copy, and ids that are null or unknown; the known ids come twice.
    tables = {"business": spark.createDataFrame([("b",), ("b",), (None,)], "business_id string"), "users": spark.createDataFrame([("u",), ("u",)], "user_id string")}
    tips = [("u", "b", None), ("u", "b", None), (None, "b", None), ("u", None, None), (None, None, "junk"), ("x", "b", "junk"), ("u", "b", "junk")]
    tables["tip"] = spark.createDataFrame(tips, "user_id string, business_id string, date string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        judged = clean.judge_rows(tables, "tip")
        exchanges = [node.output().mkString(" ") for node in _nodes(judged._jdf.queryExecution().executedPlan().initialPlan()) if node.nodeName() == "Exchange"]
        assert len([output for output in exchanges if "row#" in output]) == 1
        found = Counter((*r.row, r.reason) for r in judged.collect())
    finally:
        spark.conf.set(limit, before)
    assert found == Counter([("u", "b", None, None), ("u", "b", None, "duplicates"), (None, "b", None, "orphan_user"), ("u", None, None, "orphan_business"),
                             (None, None, "junk", "orphan_business"), ("x", "b", "junk", "orphan_user"), ("u", "b", "junk", "malformed_date")])
