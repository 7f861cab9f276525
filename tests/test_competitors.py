"""Nearest competitors in places where maps end, and of businesses that nobody is near."""

from __future__ import annotations

from bizlens.plans.geo import nearest_competitors

COLUMNS = "business_id string, latitude double, longitude double, stars double, categories string, is_open long"


def test_antimeridian_pole_ties_and_far_competitors(spark):
    rows = [("fiji", 0.0, 179.99, 4.0, "Bar, Cafe", 1), ("samoa", 0.0, -179.99, 3.0, "Cafe , Bar,Bar", 1), ("spain", 0.0, -1.0, 5.0, "Bar", 1),
            ("pole", 90.0, 0.0, 2.0, "Igloo", 1), ("near pole", 89.999, 180.0, 1.0, "Igloo", 1), ("same", 89.999, 180.0, 1.0, "Igloo", 1),
            ("shut", 0.0, 179.99, 4.0, "Bar", 0), ("nowhere", None, 1.0, 4.0, "Bar", 1), ("nan", float("nan"), 1.0, 4.0, "Bar", 1), ("alone", 0.0, 0.0, 4.0, "Zoo", 1), ("none", 0.0, 0.0, 4.0, None, 1)]
    frame = spark.createDataFrame(rows + rows[:2], COLUMNS)
    found = {(r.business_id, r.rank): tuple(r)[2:] for r in nearest_competitors(frame, k=2).collect()}
    assert {key: (v[0], v[2], v[3]) for key, v in found.items()} == {
        ("fiji", 1): ("samoa", 2, 1.0), ("fiji", 2): ("spain", 1, -1.0), ("samoa", 1): ("fiji", 2, -1.0), ("samoa", 2): ("spain", 1, -2.0),
        ("spain", 1): ("samoa", 1, 2.0), ("spain", 2): ("fiji", 1, 1.0), ("pole", 1): ("near pole", 1, 1.0), ("pole", 2): ("same", 1, 1.0),
        ("near pole", 1): ("same", 1, 0.0), ("near pole", 2): ("pole", 1, -1.0), ("same", 1): ("near pole", 1, 0.0), ("same", 2): ("pole", 1, -1.0)}
    assert 2 < found["fiji", 1][1] < 3 and found["same", 1][1] == 0
    assert nearest_competitors(frame.where("false")).collect() == []


def test_a_crowd_on_one_spot(spark):
    """20,000 businesses at one address, which make 400 million pairs, and one some way off."""
    crowd = spark.range(20_000).selectExpr("format_string('b%05d', id) business_id", "1d latitude", "2d longitude", "3d stars", "if(id % 2 = 0, 'Bar, Cafe', 'Bar') categories", "1L is_open")
    far = spark.createDataFrame([("far", 1.5, 2.0, 4.0, "Cafe", 1)], COLUMNS)
    found = {}
    for r in nearest_competitors(crowd.unionByName(far), k=3).where("business_id in ('b00001', 'b00002', 'b19999', 'far')").orderBy("rank").collect():
        found.setdefault(r.business_id, []).append((r.competitor_id, r.shared_categories))
    assert found == {
        "b00001": [("b00000", 1), ("b00002", 1), ("b00003", 1)], "b00002": [("b00000", 2), ("b00001", 1), ("b00003", 1)],
        "b19999": [("b00000", 1), ("b00001", 1), ("b00002", 1)], "far": [("b00000", 1), ("b00002", 1), ("b00004", 1)]}
