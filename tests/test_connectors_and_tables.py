"""Connectors, table lifecycle and the hand-written cases of the loaders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bizlens.functions.attributes import as_flag_map
from bizlens.functions.hours import work_hours
from bizlens.functions.users import elite_years
from bizlens.plans import loaders, reports
from bizlens.sources import tables
from bizlens.sources.connectors import connector_append, connector_view
from bizlens.specs import REVIEW
from bizlens.workspace import Workspace


def test_connector_round_trip_with_files(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    opts = {"path": os.path.join(scratch, "ext")}
    connector_append(df, "parquet", opts)
    connector_append(df, "parquet", opts)
    view = connector_view(spark, "ext_rows", "parquet", opts)
    assert view.count() == 4
    assert spark.sql("SELECT count(*) AS n FROM ext_rows WHERE v = 'a'").first().n == 2


def test_table_lifecycle(spark):
    ws = Workspace.fresh(spark)
    name = ws.table("review")
    assert tables.create_table(spark, name, REVIEW.typed_schema)
    assert not tables.create_table(spark, name, REVIEW.typed_schema)
    rows = spark.createDataFrame([("r1", "u", "b", 4.7, None, "t", 3000000000, 1, 2)],
                                 "review_id string, user_id string, business_id string, stars double, date string, "
                                 "text string, useful bigint, funny bigint, cool bigint")
    tables.append_table(loaders.typed_review(rows), name)
    tables.append_table(loaders.typed_review(rows), name)
    got = spark.table(name).collect()
    assert len(got) == 2 and got[0].stars == 4 and got[0].useful is None
    tables.truncate_table(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).columns == REVIEW.typed_columns
    tables.truncate_table(spark, name)
    tables.drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
    tables.drop_table(spark, name)


def test_loading_twice_equals_once(spark, sf0001):
    from bizlens.sources.raw import read_raw

    ws = Workspace.fresh(spark)
    raw = read_raw(spark, sf0001, "users")
    first = sorted(map(tuple, loaders.load_entity(raw, loaders.USERS, ws.table("users")).collect()))
    second = sorted(map(tuple, loaders.load_entity(raw, loaders.USERS, ws.table("users")).collect()))
    assert first == second and len(first) == raw.count()


def test_elite_encodings(spark):
    # Made-up elite texts in each encoding the feed uses.
    rows = [('{"year": 2015}',), ("2015,2016",), ("[2017, 2018]",), ("",), (None,), ("2014, 2015,",)]
    df = spark.createDataFrame(rows, "elite string").select(elite_years("elite").alias("e"))
    assert [r.e for r in df.collect()] == [[2015], [2015, 2016], [2017, 2018], [], [], [2014, 2015]]


@pytest.mark.parametrize(("text", "hours"), [
    ("8:0-17:30", 9.5), ("22:15-6:0", 7.75), ("0:0-0:0", 24.0), ("25:0-3:0", None), ("closed", None),
    (None, None), ("9-17", None), ("9:00 - 17:00", None), ("", None), ("18:0-2:0", 8.0),
])
def test_work_hours(spark, text, hours):
    got = spark.createDataFrame([(text,)], "t string").select(work_hours("t").alias("h")).first().h
    assert got == hours


def test_flag_maps(spark):
    rows = [("{'lot': True, 'street': None}",), ("{}",), ("None",), ("junk",), (None,), ("{'a': True, 'a': False}",)]
    got = [r.m for r in spark.createDataFrame(rows, "t string").select(as_flag_map(F.col("t")).alias("m")).collect()]
    assert got == [{"lot": True, "street": None}, {}, None, None, None, {"a": False}]


def test_business_activity_product_and_padding(spark):
    # A made-up business with 2 photos, 3 tips, 1 check-in row and 2 reviews, and one without photos.
    b = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    photo = spark.createDataFrame([("c", f"p{i}", "b1", "food") for i in range(2)], loaders.PHOTO.typed_schema)
    tip = spark.createDataFrame([(f"u{i}", bid, "t", None, 0) for i in range(3) for bid in ("b1", "b2")],
                                loaders.TIP.typed_schema)
    checkin = spark.createDataFrame([("b1", "2020-01-01 00:00:00"), ("b2", "2020-01-01 00:00:00")],
                                    loaders.CHECKIN.typed_schema)
    review = spark.createDataFrame([(f"r{i}", "u", bid, 5, None, "x", 0, 0, 0) for i in range(2) for bid in ("b1", "b2")],
                                   loaders.REVIEW.typed_schema)
    out = reports.business_activity(b, photo, tip, checkin, review)
    by_business = {r.review_business_id: r["count"] for r in out.groupBy("review_business_id").count().collect()}
    assert by_business == {"b1": 12, "b2": 2}
    padded = out.where("review_business_id = 'b2'")
    assert padded.where(F.col("tip_user_id").isNotNull() | F.col("checkin_date").isNotNull()).count() == 0


def test_top_reviewers_keeps_ties(spark):
    # Made-up users: two tie for the most reviews, one repeated row, one NULL count.
    rows = [("a", "A", 9), ("b", "B", 9), ("b", "B", 9), ("c", "C", 5), ("d", "D", None)]
    users = spark.createDataFrame(rows, "user_id string, name string, review_count bigint")
    got = sorted(tuple(r) for r in reports.top_reviewers(users).collect())
    assert got == [("a", "A", 9), ("b", "B", 9)]
    empty = spark.createDataFrame([("x", "X", None)], "user_id string, name string, review_count bigint")
    assert reports.top_reviewers(empty).count() == 0


def test_json_scans_and_records(spark, scratch):
    from bizlens.sources.raw import from_records, json_scan_inferred, json_scan_with_schema
    from bizlens.specs import RAW_REVIEW

    path = os.path.join(scratch, "review.json")
    # Made-up review lines: a fractional star, a missing field and a broken line.
    with open(path, "w") as f:
        f.write('{"review_id": "r1", "stars": 4.7, "useful": 1}\n{"review_id": "r2"}\n{"review_id": \n')
    inferred = json_scan_inferred(spark, path)
    assert "_corrupt_record" in inferred.columns and "stars" in inferred.columns
    declared = json_scan_with_schema(spark, path, RAW_REVIEW.json())
    rows = declared.collect()
    assert declared.schema == RAW_REVIEW and len(rows) == 3
    assert rows[0].stars == 4.7 and rows[1].stars is None and rows[2].review_id is None
    typed = loaders.typed_review(declared).collect()
    assert typed[0].stars == 4
    recs = from_records(spark, [("r9", None, None, 5.0, None, "t", 1, 2, 3)], RAW_REVIEW)
    assert recs.count() == 1 and recs.schema == RAW_REVIEW


def test_partitioned_export_overwrite_is_idempotent(spark, sf0001, scratch):
    from bizlens.plans.catalog import partitioned_review_export
    from bizlens.sources.raw import read_raw

    raw = read_raw(spark, sf0001, "review")
    folder = os.path.join(scratch, "by_month")
    first = sorted(map(repr, map(tuple, partitioned_review_export(raw, folder).collect())))
    second = sorted(map(repr, map(tuple, partitioned_review_export(raw, folder).collect())))
    assert first == second
    rows = partitioned_review_export(raw, folder).collect()
    assert sum(r.rows for r in rows) == raw.select("review_id").distinct().count()
    assert any(r.year is None and r.month is None for r in rows) or raw.where("date is null").count() == 0


def test_averages_of_groups_without_stars(spark):
    from bizlens.plans import categories, geo

    # Made-up business whose only reviews carry no stars.
    business = spark.createDataFrame(
        [("b1", "Cafes", 1, 40.0, -75.0, "S", "C")],
        "business_id string, categories string, is_open bigint, latitude double, longitude double, state string, city string")
    review = spark.createDataFrame([("r1", "b1", None, "2020-01-01 00:00:00")],
                                   "review_id string, business_id string, stars double, date string")
    assert categories.category_rating_stats(business, review).first().avg_stars is None
    assert categories.category_trend_by_year(business, review).first().avg_stars is None
    assert geo.geo_grid_density(business, review).first().avg_stars is None
