"""Friends' earlier reviews, on small tables built here."""

from __future__ import annotations

from bizlens.plans.influence import friend_led_reviews, shared_places

USERS = [("hub", "a, b, c"), ("a", "b"), ("b", None), ("c", "None")]
REVIEWS = [
    ("r1", "hub", "x", 5.0, "2020-01-01 10:00:00"), ("r2", "hub", "x", 3.0, "2020-01-02 10:00:00"), ("r3", "hub", "y", 1.0, "2020-01-01 10:00:00"),
    ("r4", "a", "x", 4.0, "2020-01-03 10:00:00"), ("r5", "b", "x", None, "2020-01-03 10:00:00"), ("r6", "b", "x", 2.0, "2020-01-04 10:00:00"),
    ("r7", "c", "z", 2.0, "2020-01-04 10:00:00"), ("r8", "hub", "z", 2.0, "2020-01-04 10:00:00"),
]


def _tables(spark):
    users = spark.createDataFrame(USERS, "user_id string, friends string")
    return users, spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars double, date string")


def test_friends_reviews_before_each_review(spark):
    found = {r.review_id: (r.friends_before, r.friend_avg_stars) for r in friend_led_reviews(*_tables(spark)).collect()}
    assert found == {"r1": (0, None), "r2": (0, None), "r3": (0, None), "r4": (1, 4.0), "r5": (1, 4.0), "r6": (2, 4.0), "r7": (0, None), "r8": (0, None)}


def test_friends_are_told_only_of_places_they_know(spark):
    """A user with many reviews and friends sends each friend the shared places alone."""
    review = _tables(spark)[1]
    edges = spark.createDataFrame([("a", "hub"), ("b", "hub"), ("c", "hub"), ("a", "b"), ("hub", "stranger")], "user_a string, user_b string")
    found = sorted(tuple(r) for r in shared_places(edges, review).collect())
    pairs = [("a", "hub", "x"), ("b", "hub", "x"), ("c", "hub", "z"), ("a", "b", "x")]
    assert found == sorted(pairs + [(b, a, place) for a, b, place in pairs])
