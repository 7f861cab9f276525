"""Physical plans: pushed filters, pruned scans, no Python rows, no Cartesian products."""

from __future__ import annotations

import pytest

from bizlens.plans import catalog, categories, checkins, geo, hours, quality, ratings, reports, text, users

PLANNED = {
    "business_activity": reports.run_business_activity,
    "review_authors": reports.run_review_authors,
    "weekend_peaks": reports.run_weekend_peaks,
    "activity_feed": reports.run_activity_feed,
    "validate_tables": quality.run_validate_tables,
    "rolling_rating_90d": ratings.run_rolling_rating_90d,
    "city_top_businesses": ratings.run_city_top_businesses,
    "latest_reviews_preview": ratings.run_latest_reviews_preview,
    "category_rollup": categories.run_category_rollup,
    "nearby_business_pairs": geo.run_nearby_business_pairs,
    "tip_then_review": users.run_tip_then_review,
    "user_activity_sessions": users.run_user_activity_sessions,
    "checkin_peak_hour": checkins.run_checkin_peak_hour,
    "near_duplicate_reviews": text.run_near_duplicate_reviews,
    "open_at_time": hours.run_open_at_time,
    "register_entity_views": catalog.run_register_entity_views,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_pushed_to_scan(spark, sf0001):
    plan = _plan(reports.run_working_hours(spark, sf0001))
    assert "PushedFilters: [IsNotNull(is_open), EqualTo(is_open,1)]" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.run_category_lists(spark, sf0001))
    assert "ReadSchema: struct<categories:string>" in plan


def test_nested_fields_pruned(spark, sf0001):
    plan = _plan(reports.run_working_hours(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "attributes" not in read and "hours" in read


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = _plan(PLANNED[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
