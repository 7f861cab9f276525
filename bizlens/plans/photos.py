"""Photo reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.sources.raw import read_raw


def photo_label_mix(photo: DataFrame) -> DataFrame:
    """Per business and photo label (as stored, NULL its own label): photos and
    their share of the business's photos.

    Counts are one aggregate per (business, label); the per-business totals
    are a second aggregate of those few rows, joined back by business.
    """
    per_label = photo.groupBy("business_id", "label").agg(F.count(F.lit(1)).alias("photos"))
    totals = per_label.groupBy("business_id").agg(F.sum("photos").alias("total"))
    return per_label.join(totals, "business_id").select(
        "business_id", "label", "photos", (F.col("photos") / F.col("total")).alias("share"))


def run_photo_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    return photo_label_mix(read_raw(spark, folder, "photo"))
