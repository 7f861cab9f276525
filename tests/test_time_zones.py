"""Time-based jobs give the same rows whatever the session time zone."""

from __future__ import annotations

import os

import pytest

from bizlens.plans import checkins, hours, ratings, users
from bizlens.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

JOBS = {
    "review_gaps_by_user": users.run_review_gaps_by_user,
    "user_activity_sessions": users.run_user_activity_sessions,
    "tip_then_review": users.run_tip_then_review,
    "review_response_time": users.run_review_response_time,
    "rolling_rating_90d": ratings.run_rolling_rating_90d,
    "latest_reviews_preview": ratings.run_latest_reviews_preview,
    "monthly_review_trend": ratings.run_monthly_review_trend,
    "checkin_hour_heatmap": checkins.run_checkin_hour_heatmap,
    "hours_clock_seconds": hours.run_hours_clock_seconds,
}


@pytest.fixture
def far_zone(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/Los_Angeles")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_another_zone(spark, data_dir, far_zone, name):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same_rows(JOBS[name](spark, folder), folder, reference_sql(name))
