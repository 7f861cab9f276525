"""External stores reached through Spark data source connectors.

A connector is named by its format (``jdbc``, ``parquet``, or any format
whose jar is on the cluster's classpath, such as a Cassandra connector) and
its options.  Rows are written unflattened, as the source produced them.  For
a store without lists and nested fields, such as CSV files, ``as_flat_columns``
turns those into JSON text, and ``from_flat_columns`` turns them back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.conform import conform_schema

NESTED = (T.ArrayType, T.StructType, T.MapType)


def connector_append(df: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Append ``df``'s rows to the external table the options name."""
    df.write.format(fmt).options(**dict(options)).mode("append").save()


def connector_view(spark: SparkSession, name: str, fmt: str, options: Mapping[str, str]) -> DataFrame:
    """Expose an external table as a temporary view ``name`` and return it."""
    df = spark.read.format(fmt).options(**dict(options)).load()
    df.createOrReplaceTempView(name)
    return df


#: Text that some stores change: empty text becomes null, and white space at the ends is lost.
AT_RISK = r'\A\z|\A[\s"]|\s\z'


def as_flat_columns(df: DataFrame) -> DataFrame:
    """``df`` for a store of plain columns: lists, maps and nested fields become JSON text.

    Text that is empty, starts with a quote or has white space at an end is put in quotes, so that it
    differs from null and isn't trimmed; null stays null.
    """
    def flat(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, NESTED):
            return F.to_json(value, {"ignoreNullFields": "false"}).alias(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(value.rlike(AT_RISK), F.concat(F.lit('"'), value, F.lit('"'))).otherwise(value).alias(f.name)
        return value

    return df.select(*map(flat, df.schema))


def from_flat_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows written by ``as_flat_columns`` with the types of ``schema`` again, whatever types the store gives them."""
    def whole(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, NESTED):
            return F.from_json(value, f.dataType).alias(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(value.startswith('"'), F.substr(value, F.lit(2), F.char_length(value) - 2)).otherwise(value).alias(f.name)
        return value

    return conform_schema(df.select(*map(whole, schema)), schema)
