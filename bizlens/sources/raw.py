"""Reading the raw entity collections.

Raw collections may be stored as Parquet copies of the JSON records (one
``<name>.parquet`` per entity in a folder) or as JSON-lines files.  Either
way the schema is declared, never inferred: inference costs extra passes
and drops fields that no record in a sample happens to carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bizlens.specs import ENTITIES


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """A raw entity collection from its Parquet copy, shaped by its declared raw schema.

    Fields the raw schema does not declare are dropped; declared fields the
    file lacks come back NULL, so downstream plans never fail on absence.
    """
    spec = ENTITIES[entity]
    df = read_parquet_table(spark, folder, entity)
    present = set(df.columns)
    from pyspark.sql import functions as F

    cols = []
    for f in spec.raw_schema.fields:
        if f.name in present:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def json_scan_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """JSON lines with an inferred schema (one extra pass over the input)."""
    return spark.read.json(path)


def json_scan_with_schema(
    spark: SparkSession, path: str | list[str], schema: T.StructType | str, mode: str = "PERMISSIVE"
) -> DataFrame:
    """JSON lines read with a declared schema in one pass.

    ``schema`` may also be a JSON-serialised StructType, so a schema kept as
    text in a catalog or config can be restored without re-inference.
    """
    if isinstance(schema, str):
        import json

        schema = T.StructType.fromJson(json.loads(schema))
    return spark.read.schema(schema).option("mode", mode).json(path)


def from_records(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A small list of typed records as a DataFrame (lookup tables, test rows)."""
    return spark.createDataFrame(rows, schema)
