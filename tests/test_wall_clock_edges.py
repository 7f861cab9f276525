"""Same-second events, late stream rows and texts that end in a line break."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlens.functions.attributes import as_flag_map, as_price_level, as_word
from bizlens.functions.dates import strict_time_of, time_of
from bizlens.functions.hours import work_hours
from bizlens.plans.users import user_activity_sessions
from bizlens.specs import RAW_REVIEW, TIP


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_events_of_one_second_stay_in_one_session(spark, broadcast):
    review = spark.createDataFrame([("r1", "u", "b", 4.0, "2020-01-01 00:00:00", "x", 0, 0, 0)], RAW_REVIEW)
    tip = spark.createDataFrame([("u", "b", f"tip {i}", "2020-01-01 02:00:00", 0) for i in range(3)], TIP.raw_schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = user_activity_sessions(review, tip).orderBy("session_start").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [(r.events, r.reviews, r.tips, r.session_start == r.session_end) for r in found] == [(1, 1, 0, True), (3, 0, 3, True)]


def test_a_final_line_break_is_not_part_of_a_full_match(spark):
    row = spark.range(1).select(
        work_hours(F.lit("9:0-17:0\n")).alias("hours"), time_of(F.lit("2020-01-01 10:00:00\n")).alias("time"),
        strict_time_of(F.lit("2020-01-01 10:00:00\n")).alias("strict"), as_word(F.lit("'quiet'\n")).alias("word"), as_price_level(F.lit("2\n")).alias("level"),
        as_flag_map(F.lit("{'lot': True}\n")).alias("flags")).first()
    assert all(value is None for value in row)
