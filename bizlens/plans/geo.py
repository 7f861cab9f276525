"""Location reports: a grid of business density and pairs of close businesses."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.categories import category_set
from bizlens.operators.topk import top_k_per_group
from bizlens.plans.ratings import distinct_reviews
from bizlens.sources.raw import read_raw
from bizlens.workspace import cut_lineage

# Mean Earth radius in km for the haversine distance.
EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def _located(business: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per business with usable (non-NULL, non-NaN) coordinates."""
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & ~F.isnan("latitude") & ~F.isnan("longitude"))
    return business.select("business_id", "latitude", "longitude", *cols).where(ok) \
        .dropDuplicates(["business_id"])


def geo_grid_density(business: DataFrame, review: DataFrame) -> DataFrame:
    """Businesses, open businesses, reviews and mean stars per tenth-of-a-degree cell."""
    b = _located(business, "is_open").select(
        "business_id", "is_open",
        F.floor(F.col("latitude") * 10).try_cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * 10).try_cast("int").alias("lon_cell"),
    )
    per = distinct_reviews(review, "business_id", "stars").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("k"))
    return (
        b.join(per, "business_id", "left")
        .groupBy("lat_cell", "lon_cell")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.count_if(F.col("is_open") == 1).alias("open_businesses"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
            F.try_divide(F.sum("s"), F.sum("k")).alias("avg_stars"),
        )
    )


def run_geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return geo_grid_density(read_raw(spark, folder, "business"), read_raw(spark, folder, "review"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearby_business_pairs(business: DataFrame, max_km: float = 0.2) -> DataFrame:
    """All pairs of businesses at most ``max_km`` apart (haversine).

    Candidates come from a grid join.  Latitude bands are taller than
    ``max_km``; within a band, the circle of longitudes is cut into equal
    cells at least as wide as the longitude gap two points ``max_km`` apart
    can have anywhere in that band or its neighbours.  Each business probes
    the neighbouring bands and, in each, its own cell and the two beside it
    (wrapping at the antimeridian), so a close pair always meets in exactly
    one probe; the exact distance then filters.  Near the poles a band is
    one cell.
    """
    band_deg = max_km / KM_PER_DEGREE * 1.0001
    half_angle = math.sin(max_km / (2 * EARTH_RADIUS_KM))
    b = _located(business).withColumn("band", F.floor(F.col("latitude") / band_deg).try_cast("long"))

    def cells(band: Column) -> Column:
        # Pole-side edge of bands band-1..band+1 bounds cos(latitude) from below.
        edge = F.least(F.greatest(F.abs((band - 1) * band_deg), F.abs((band + 2) * band_deg)), F.lit(90.0))
        ratio = F.lit(half_angle) / F.cos(F.radians(edge))
        width = F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0)))) * 1.0001
        n = F.floor(F.lit(360.0) / width)
        return F.when((ratio < 1.0) & (n >= 3), n).otherwise(F.lit(1)).cast("long")

    def cell_of(n: Column) -> Column:
        return F.pmod(F.floor((F.col("longitude") + 180.0) * n / 360.0).try_cast("long"), n)

    home = (
        b.withColumn("n", cells(F.col("band")))
        .select(F.col("business_id").alias("business_b"), F.col("latitude").alias("lat_b"),
                F.col("longitude").alias("lon_b"), "band", cell_of(F.col("n")).alias("cell"))
    )
    probe = (
        b.select("business_id", "latitude", "longitude",
                 F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("pband"))
        .withColumn("n", cells(F.col("pband")))
        .withColumn("c", cell_of(F.col("n")))
        .select("business_id", "latitude", "longitude", "pband",
                F.explode(F.array_distinct(F.array(
                    F.pmod(F.col("c") - 1, F.col("n")), F.col("c"), F.pmod(F.col("c") + 1, F.col("n"))
                ))).alias("pcell"))
    )
    cand = probe.join(home, (probe.pband == home.band) & (probe.pcell == home.cell)) \
        .where(F.col("business_id") < F.col("business_b"))
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"))
    return cand.select(
        F.col("business_id").alias("business_a"), "business_b", d.alias("distance_km")
    ).where(F.col("distance_km") <= max_km)


def run_nearby_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return nearby_business_pairs(read_raw(spark, folder, "business"))


def nearest_competitors(business: DataFrame, k: int = 5, finest_km: float = 0.02) -> DataFrame:
    """Per open business, the ``k`` nearest open businesses that share a category, however far away.

    Businesses lie in cubes of space, so neither the poles nor the antimeridian need care.  Cubes of each level are twice
    as wide as those of the level before, from ``finest_km`` until one on each side of the centre holds half of the Earth.  The first
    cube around a business that holds ``k`` others of one of its categories tells how far the ``k`` nearest can be: no
    farther than its diagonal.  So the next wider cube and those around it hold them all.  Dense places
    stay within narrow cubes, and only remote or rare businesses look far.

    Of many businesses on one spot, only the first ``k`` + 1 ids of each category can be among anybody's nearest, and
    only those are looked at.
    """
    top = math.ceil(math.log2(EARTH_RADIUS_KM / finest_km)) + 1
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.transform(F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)), lambda x: x * EARTH_RADIUS_KM)
    places = cut_lineage(_located(business.where(F.col("is_open") == 1), "stars", category_set("categories").alias("categories")).withColumn("point", point))
    listed = places.select("*", F.explode("categories").alias("category"))

    def cube(level: Column) -> Column:
        return F.transform("point", lambda x: F.floor(x / (F.lit(finest_km) * F.pow(F.lit(2.0), level))).cast("long"))

    cubes = F.inline(F.transform(F.sequence(F.lit(0), F.lit(top)), lambda level: F.struct(level.alias("level"), cube(level).alias("cube"))))
    seen = cut_lineage(top_k_per_group(listed, ["category", "latitude", "longitude"], [F.col("business_id")], k + 1).drop("rank"))
    crowded = seen.select("category", "point", cubes).groupBy("category", "level", "cube").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k)
    # Tables grow when they are exploded, more than Spark expects, so none is broadcast.
    near = listed.select("business_id", "category", "point", cubes).join(crowded.hint("merge"), ["category", "level", "cube"]) \
        .groupBy("business_id").agg(F.min("level").alias("near"))
    level = F.least(F.coalesce("near", F.lit(top)) + 1, F.lit(top))
    looking = listed.join(near.hint("merge"), "business_id", "left").withColumn("level", level)
    around = F.array(*[F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    looking = looking.withColumn("cube", F.explode(F.transform(around, lambda step: F.zip_with(cube(F.col("level")), step, lambda x, d: x + d))))
    theirs = seen.select(F.col("business_id").alias("competitor_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                         F.col("stars").alias("their_stars"), F.col("categories").alias("their_categories"), "category", F.col("point").alias("their_point"), "point", cubes).drop("point")
    apart = F.aggregate(F.zip_with("point", "their_point", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    reach = F.lit(finest_km) * F.pow(F.lit(2.0), F.col("level"))
    shared = F.array_intersect("categories", "their_categories")
    # Two businesses meet in each category that they share; the first one counts.
    pairs = looking.join(theirs.hint("merge"), ["category", "level", "cube"]).where(
        (F.col("business_id") != F.col("competitor_id")) & ((F.col("level") == top) | (apart <= reach * reach))).where(shared[0] == F.col("category"))
    distance = F.round(haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")), 3)
    found = pairs.select("business_id", "competitor_id", distance.alias("distance_km"), F.size(shared).alias("shared_categories"),
                         (F.col("stars") - F.col("their_stars")).alias("stars_lead"))
    best = top_k_per_group(found, ["business_id"], [F.col("distance_km"), F.col("competitor_id")], k)
    return best.select("business_id", F.col("rank").cast("int"), "competitor_id", "distance_km", "shared_categories", "stars_lead")


def run_nearest_competitors(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_competitors(read_raw(spark, folder, "business"))
