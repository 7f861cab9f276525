"""Shaping operators: conform to a schema, flatten nested fields, prefix columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One ``select`` that picks the schema's columns by name, in its order, cast
    with ``try_cast`` (a value that does not fit, e.g. 3,000,000,000 for an int,
    becomes NULL instead of failing the job).  Missing columns become NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def nested_field(df: DataFrame, path: str) -> Column:
    """``parent.child`` as a column, or a NULL string if the parent is not a struct
    or lacks the child (a parent NULL in every record may be read as text)."""
    parent, _, child = path.partition(".")
    if parent in df.columns:
        t = df.schema[parent].dataType
        if isinstance(t, T.StructType) and child in t.fieldNames():
            return F.col(parent).getField(child)
        if isinstance(t, T.MapType):
            return F.col(parent).getItem(child)
    return F.lit(None).cast("string")


def qualified_star(frames: Mapping[str, DataFrame]) -> list[Column]:
    """Every column of each aliased input, named ``<alias>_<column>``."""
    out = []
    for alias, df in frames.items():
        out.extend(F.col(f"{alias}.`{c}`").alias(f"{alias}_{c}") for c in df.columns)
    return out
