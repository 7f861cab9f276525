"""Forecast check-ins: good enough, and blind to what comes later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizlens.ml.checkin_forecast import checkin_forecast, monthly_checkins
from bizlens.sources.raw import read_raw


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_better_than_last_year(spark, data_dir, scale):
    checkin = read_raw(spark, f"{data_dir}/{scale}", "checkin")
    monthly = monthly_checkins(checkin)
    last = {(r.business_id, f"2022-{r.month:02}"): r.checkins for r in monthly.where("year = 2021").collect()}
    own = {(r.business_id, f"2022-{r.month:02}"): r.checkins for r in monthly.where("year = 2022").collect()}
    rows = checkin_forecast(checkin).collect()
    assert len(rows) == 12 * monthly.where("year < 2022").select("business_id").distinct().count()
    assert all(r.forecast >= 0 and r.checkins == own.get((r.business_id, r.month), 0) for r in rows)
    error = lambda values: sum((x - r.checkins) ** 2 for x, r in zip(values, rows, strict=True)) ** 0.5
    assert error([r.forecast for r in rows]) <= 0.9 * error([last.get((r.business_id, r.month), 0) for r in rows])


def test_later_checkins_change_nothing(spark, sf0001):
    checkin = read_raw(spark, sf0001, "checkin")
    more = checkin.select("business_id", F.concat_ws(", ", "date", F.lit("2022-05-05 10:00:00"), F.lit("2022-05-06 10:00:00")).alias("date"))
    before, after = ({(r.business_id, r.month): r.forecast for r in checkin_forecast(x).collect()} for x in (checkin, more))
    assert before == {key: pytest.approx(after[key]) for key in before}


def test_a_short_history(spark):
    # Made-up check-ins of a single year.
    rows = spark.createDataFrame([("b", "2021-03-01 10:00:00, 2021-03-02 10:00:00")], "business_id string, date string")
    found = {r.month: r.forecast for r in checkin_forecast(rows).collect()}
    assert found["2022-03"] == pytest.approx(2) and found["2022-04"] == 0
    assert checkin_forecast(rows.limit(0)).count() == 0
