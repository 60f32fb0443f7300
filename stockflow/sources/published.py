"""Versioned tables: a new version becomes current only once fully written.

Each publish writes the whole table to a fresh folder under `root`, and only
after that write has committed appends one row naming it to `root/_versions`.
Readers take the newest listed version, so they never see a half-written
table, and no earlier version is touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSIONS = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
])


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write df as the next version of the table at root; return its folder."""
    root = root.rstrip("/")
    now = dt.datetime.now(dt.timezone.utc)
    version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    marker = spark.createDataFrame([(version, path, now.replace(tzinfo=None))], _VERSIONS)
    marker.coalesce(1).write.mode("append").parquet(f"{root}/_versions")
    return path


def current_path(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete version of the table at root."""
    row = (
        spark.read.schema(_VERSIONS).parquet(f"{root.rstrip('/')}/_versions")
        .agg(F.max_by("path", F.struct("published_at", "version")).alias("path"))
        .first()
    )
    if row is None or row["path"] is None:
        raise FileNotFoundError(f"no published version under {root}")
    return row["path"]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at root."""
    return spark.read.parquet(current_path(spark, root))


_BATCHES = T.StructType([
    T.StructField("batch", T.StringType(), False),
    T.StructField("part", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])


def is_committed(spark: SparkSession, root: str, batch: str) -> bool:
    """Whether a batch of that name is already listed under root."""
    listed = _listed(spark, root)
    return listed is not None and listed.filter(F.col("batch") == batch).limit(1).count() > 0


def has_batches(spark: SparkSession, root: str) -> bool:
    """Whether any batch is listed under root."""
    listed = _listed(spark, root)
    return listed is not None and not listed.isEmpty()


class Batch:
    """New rows for several tables under one root, which readers see all at once or not at all.

    Every part is written to a fresh folder. Only `commit` lists them, in one file, so
    a run stopped before it leaves folders that no reader looks at. One
    writer at a time may add to a root.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.now = dt.datetime.now(dt.timezone.utc)
        self.name = name or f"{self.now:%Y%m%dT%H%M%S%f}"
        self.attempt = uuid.uuid4().hex[:12]
        self.parts: list[tuple] = []

    def write(self, part: str, df: DataFrame) -> DataFrame:
        """Write the rows of one table; later parts can be worked out from the rows returned, as written."""
        path = f"{self.root}/{part}/batch={self.name}-{self.attempt}"
        df.write.mode("errorifexists").parquet(path)
        self.parts.append((self.name, part, path, self.now.replace(tzinfo=None)))
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> None:
        """Make all parts visible."""
        marker = self.spark.createDataFrame(self.parts, _BATCHES)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_batches")


def append_batch(frames: dict[str, DataFrame], root: str, batch: str | None = None) -> str:
    """Append one batch of rows to each named table under root, all or nothing.

    A named batch (a stream's batch id, say) that is already listed is not written again.
    """
    spark = next(iter(frames.values())).sparkSession
    if batch is not None and is_committed(spark, root, batch):
        return batch
    made = Batch(spark, root, batch)
    for part, df in frames.items():
        made.write(part, df)
    made.commit()
    return made.name


def newest_parts(spark: SparkSession, root: str) -> set[str]:
    """The tables that the newest committed batch under root has rows for."""
    listed = _listed(spark, root)
    if listed is None:
        return set()
    newest = listed.agg(F.max("committed_at").alias("committed_at"))
    return {row.part for row in listed.join(newest, "committed_at").select("part").distinct().collect()}


def _listed(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_BATCHES).parquet(f"{root.rstrip('/')}/_batches")
    except Exception as exc:  # no batch has been committed yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def committed_paths(spark: SparkSession, root: str, part: str) -> list[str]:
    """Folders of the committed batches of one table under root, one per batch."""
    listed = _listed(spark, root)
    if listed is None:
        return []
    rows = (
        listed.filter(F.col("part") == part)
        .groupBy("batch").agg(F.min_by("path", "committed_at").alias("path"))
        .collect()
    )
    return sorted(r["path"] for r in rows)


def read_batches(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    """All committed rows of one table under root; empty with `schema` before the first batch."""
    paths = committed_paths(spark, root, part)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_batch(spark: SparkSession, root: str, part: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of one table in the newest committed batch under root, or None before the first."""
    paths = committed_paths(spark, root, part)
    if not paths:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(paths[-1])
