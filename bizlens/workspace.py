"""Where jobs keep the tables, checkpoints and folders they write.

Jobs that persist results need a folder that every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; it is
read from the session and never invented here.  Each job run takes its own
sub-folder and its own catalog database, so concurrent runs never collide.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: bind the context to the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and return a reader of it.

    Used before a job overwrites a table it also reads, and to keep long
    plans short.  A reliable checkpoint survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class Workspace:
    """A private folder plus a private catalog database for one job run."""

    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "bizlens") -> "Workspace":
        token = uuid.uuid4().hex[:12]
        root = f"{shared_root(spark)}/{prefix}-{token}"
        database = f"{prefix}_{token}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/tables'")
        return cls(root=root, database=database)

    def path(self, *parts: str) -> str:
        return "/".join((self.root,) + parts)

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"
