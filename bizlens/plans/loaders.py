"""Entity loaders: raw records in, typed tables out.

Each loader is a single projection over the raw collection (flatten nested
fields, cast to the table's types) followed by a table overwrite, so a
reload replaces the table and loading twice equals loading once.  No loader
filters or deduplicates: rows in equal rows out.

Conversions, as the typed tables store them:

* business: ``hours.<Day>`` and 18 ``attributes.<Name>`` fields lifted to
  columns; latitude, longitude and stars to decimal(13,2) (shortest decimal
  form of the double, rounded half away from zero); review_count to text.
* users: counters to int (out-of-range values become NULL); average_stars to
  decimal(13,2); ``elite`` read from any encoding into a sorted list of
  distinct years, ``year`` its maximum.
* review: stars to int by truncation toward zero; vote counts to int.
* tip: compliment_count to int.  photo, checkin: copied as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.users import elite_years
from bizlens.operators.conform import conform_schema, nested_field
from bizlens.sources.raw import read_raw
from bizlens.sources.tables import create_table, overwrite_table
from bizlens.specs import (
    ATTRIBUTES, BUSINESS, CHECKIN, DAYS, ENTITIES, PHOTO, REVIEW, TIP, USERS, TableSpec,
)
from bizlens.workspace import Workspace


def typed_business(raw: DataFrame) -> DataFrame:
    flat = raw.select(
        *[F.col(c) for c in ("business_id", "name", "address", "city", "state", "postal_code",
                             "latitude", "longitude", "stars", "review_count", "is_open")],
        *[nested_field(raw, f"hours.{d}").alias(d) for d in DAYS],
        F.col("categories"),
        *[nested_field(raw, f"attributes.{a}").alias(a) for a in ATTRIBUTES],
    )
    return conform_schema(flat, BUSINESS.typed_schema)


def typed_users(raw: DataFrame) -> DataFrame:
    with_elite = raw.withColumn("elite", elite_years("elite"))
    with_year = with_elite.withColumn("year", F.array_max("elite"))
    return conform_schema(with_year, USERS.typed_schema)


def typed_review(raw: DataFrame) -> DataFrame:
    return conform_schema(raw, REVIEW.typed_schema)


def typed_tip(raw: DataFrame) -> DataFrame:
    return conform_schema(raw, TIP.typed_schema)


def typed_photo(raw: DataFrame) -> DataFrame:
    return conform_schema(raw, PHOTO.typed_schema)


def typed_checkin(raw: DataFrame) -> DataFrame:
    return conform_schema(raw, CHECKIN.typed_schema)


CONVERTERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "business": typed_business,
    "users": typed_users,
    "review": typed_review,
    "tip": typed_tip,
    "photo": typed_photo,
    "checkin": typed_checkin,
}


def load_entity(raw: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Create ``table_name`` if absent, replace its rows with the converted ``raw``,
    and return a reader of the table."""
    spark = raw.sparkSession
    create_table(spark, table_name, spec.typed_schema, spec.description)
    overwrite_table(CONVERTERS[spec.table](raw), table_name)
    return spark.table(table_name)


def typed_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Raw collections under ``folder`` converted as the loaders convert them.

    Lazy: no table is written, and Catalyst prunes what a report does not use.
    """
    return [CONVERTERS[n](read_raw(spark, folder, n)) for n in names]


def _load_job(entity: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, folder: str) -> DataFrame:
        ws = Workspace.fresh(spark)
        return load_entity(read_raw(spark, folder, entity), ENTITIES[entity], ws.table(entity))

    run.__name__ = f"run_load_{entity}"
    run.__doc__ = f"Load the raw {entity} collection under ``folder`` into a fresh typed table."
    return run


run_load_business = _load_job("business")
run_load_users = _load_job("users")
run_load_review = _load_job("review")
run_load_tip = _load_job("tip")
run_load_photo = _load_job("photo")
run_load_checkin = _load_job("checkin")
