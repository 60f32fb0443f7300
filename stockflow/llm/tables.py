"""Columns of documents, and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import work_root


def texts_of(docs: DataFrame) -> DataFrame:
    """Only doc_id and text of docs, so that no other column can clash or is read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write df as Parquet where all executors can read it, and return the written table.

    Later steps neither repeat the work nor depend on the executors that did it.
    The folder defaults to a new one under spark.checkpoint.dir.
    """
    folder = folder or f"{work_root(df.sparkSession, 'corpus')}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
