"""Table definitions: the raw shape each entity arrives in and its typed form.

An entity is data, not code: a ``TableSpec`` names the table, the file stem
that routes landing files to it, the schema used to read raw records (never
inferred), the key columns, and the typed schema the table stores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Opening-hours keys of a business, Monday first.
DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# The business attributes the business table keeps, in table order.
ATTRIBUTES = (
    "RestaurantsReservations", "GoodForMeal", "BusinessParking", "Caters", "NoiseLevel",
    "RestaurantsTableService", "RestaurantsTakeOut", "RestaurantsPriceRange2", "OutdoorSeating",
    "BikeParking", "Ambience", "HasTV", "WiFi", "GoodForKids", "Alcohol", "RestaurantsAttire",
    "RestaurantsGoodForGroups", "RestaurantsDelivery",
)

# Attributes whose text is True or False.
BOOLEAN_ATTRIBUTES = (
    "RestaurantsReservations", "Caters", "RestaurantsTableService", "RestaurantsTakeOut",
    "OutdoorSeating", "BikeParking", "HasTV", "GoodForKids", "RestaurantsGoodForGroups",
    "RestaurantsDelivery",
)
# Attributes whose text is a quoted word such as u'quiet'.
WORD_ATTRIBUTES = ("NoiseLevel", "WiFi", "Alcohol", "RestaurantsAttire")
# Attributes whose text is a dict literal of key to True/False/None.
MAP_ATTRIBUTES = ("GoodForMeal", "BusinessParking", "Ambience")
# The one attribute holding a price level digit.
PRICE_ATTRIBUTE = "RestaurantsPriceRange2"

# User compliment counters, in table order.
COMPLIMENTS = (
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
)

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
DEC = T.DecimalType(13, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_BUSINESS = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", L),
    ("attributes", _struct(*[(a, S) for a in ATTRIBUTES])),
    ("categories", S),
    ("hours", _struct(*[(d, S) for d in DAYS])),
)
RAW_USERS = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("friends", S),
    ("useful", L), ("funny", L), ("cool", L), ("fans", L), ("elite", S), ("average_stars", D),
    *[(c, L) for c in COMPLIMENTS],
)
RAW_REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("date", S),
    ("text", S), ("useful", L), ("funny", L), ("cool", L),
)
RAW_TIP = _struct(
    ("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", L),
)
RAW_PHOTO = _struct(("photo_id", S), ("business_id", S), ("caption", S), ("label", S))
RAW_CHECKIN = _struct(("business_id", S), ("date", S))

TYPED_BUSINESS = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", DEC), ("longitude", DEC), ("stars", DEC),
    ("review_count", S), ("is_open", L),
    *[(d, S) for d in DAYS],
    ("categories", S),
    *[(a, S) for a in ATTRIBUTES],
)
TYPED_USERS = _struct(
    ("user_id", S), ("name", S), ("review_count", I), ("member_since", S), ("friends", S),
    ("useful", I), ("funny", I), ("cool", I), ("fans", I), ("year", I), ("average_stars", DEC),
    *[(c, I) for c in COMPLIMENTS],
    ("elite", T.ArrayType(I, True)),
)
TYPED_REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", I), ("date", S),
    ("text", S), ("useful", I), ("funny", I), ("cool", I),
)
TYPED_TIP = _struct(
    ("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", I),
)
TYPED_PHOTO = _struct(("caption", S), ("photo_id", S), ("business_id", S), ("label", S))
TYPED_CHECKIN = _struct(("business_id", S), ("date", S))


@dataclass(frozen=True)
class TableSpec:
    """One entity: its table name, routing stem, raw and typed schemas and keys."""

    table: str
    stem: str
    raw_schema: T.StructType
    typed_schema: T.StructType
    keys: tuple[str, ...]
    description: str

    @property
    def typed_columns(self) -> list[str]:
        return [f.name for f in self.typed_schema.fields]


BUSINESS = TableSpec("business", "business", RAW_BUSINESS, TYPED_BUSINESS, ("business_id",),
                     "Businesses with opening hours and attributes flattened to columns")
USERS = TableSpec("users", "user", RAW_USERS, TYPED_USERS, ("user_id",),
                  "Users with counters, compliments and elite years")
REVIEW = TableSpec("review", "review", RAW_REVIEW, TYPED_REVIEW, ("review_id",),
                   "Reviews with star rating and vote counts")
TIP = TableSpec("tip", "tip", RAW_TIP, TYPED_TIP, ("user_id", "business_id"),
                "Short tips users leave for businesses")
PHOTO = TableSpec("photo", "photo", RAW_PHOTO, TYPED_PHOTO, ("photo_id", "business_id"),
                  "Photo captions and labels")
CHECKIN = TableSpec("checkin", "checkin", RAW_CHECKIN, TYPED_CHECKIN, ("business_id",),
                    "Check-in time lists per business")

ENTITIES: dict[str, TableSpec] = {s.table: s for s in (BUSINESS, USERS, REVIEW, TIP, PHOTO, CHECKIN)}
BY_STEM: dict[str, TableSpec] = {s.stem: s for s in ENTITIES.values()}
