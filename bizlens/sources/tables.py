"""Catalog tables: create, overwrite, append, truncate, drop, views and SQL.

Tables are Parquet (Snappy) catalog tables.  Writes always go through
``conform_schema`` first, so columns are matched by name and cast to the
table's types, never matched by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.conform import conform_schema


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, description: str | None = None
) -> bool:
    """Create an empty Parquet table with ``schema`` unless it exists. True if created."""
    if spark.catalog.tableExists(name):
        return False
    spark.catalog.createTable(
        name, source="parquet", schema=schema, description=description,
        **{"compression": "snappy"},
    )
    return True


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    return spark.table(name).schema


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace every row of ``name`` with ``df``, conformed to the table's schema.

    ``df`` must not read ``name`` itself; cut its lineage first
    (``bizlens.workspace.cut_lineage``) when it does.
    """
    schema = table_schema(df.sparkSession, name)
    conform_schema(df, schema).write.insertInto(name, overwrite=True)


def append_table(df: DataFrame, name: str) -> None:
    """Add ``df``'s rows to ``name``, conformed to the table's schema."""
    schema = table_schema(df.sparkSession, name)
    conform_schema(df, schema).write.insertInto(name, overwrite=False)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows and keep the table and its schema."""
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove the table and its data, if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name} PURGE")


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Name DataFrames for SQL in this session, replacing earlier bindings."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL over the catalog and registered views; ``args`` bind named markers."""
    return spark.sql(text, args=dict(args) if args else None)


def replace_table(df: DataFrame, name: str, versions_root: str) -> str:
    """Replace ``name``'s rows by writing ``df`` to a new folder, then pointing
    the table at it.  Readers see the old or the new rows, never a partial
    write, and ``df`` may read ``name`` itself.  Returns the new folder."""
    import uuid

    spark = df.sparkSession
    target = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    conform_schema(df, table_schema(spark, name)).write.parquet(target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return target


def create_partitioned_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_col: str
) -> bool:
    """Create an empty Parquet table partitioned by ``partition_col`` (a string
    column appended to ``schema``) unless it exists.  True if created."""
    if spark.catalog.tableExists(name):
        return False
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}, `{partition_col}` string) USING parquet "
        f"PARTITIONED BY (`{partition_col}`)"
    )
    return True


def replace_files(df: DataFrame, name: str, files: DataFrame) -> None:
    """Replace all rows that came from ``files`` (file_name) in a table partitioned by
    file in column ``batch``.  The partition of a file that has no rows left is dropped."""
    spark = df.sparkSession
    rows = df.withColumn("batch", F.col("file_name"))
    overwrite_partitions(rows, name)
    stored = spark.table(name).select("batch").distinct()
    emptied = stored.join(files.select(F.col("file_name").alias("batch")), "batch", "left_semi").join(rows.select("batch"), "batch", "left_anti")
    for r in emptied.toLocalIterator():
        value = r.batch.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (batch = '{value}')")


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace exactly the partitions ``df`` has rows for; others stay.  Writing the
    same rows twice leaves the same table, so a retried step never duplicates."""
    spark = df.sparkSession
    schema = table_schema(spark, name)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        conform_schema(df, schema).write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
