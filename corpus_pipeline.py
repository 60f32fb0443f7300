"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import decontamination, jobs, near_duplicates, toxicity
from stockflow.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = jobs.train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without boilerplate lines; one left without text goes."""
    # Other columns travel as one, so that none can clash with those of the operator.
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest")
    cleaned = jobs.without_shared_lines(docs.select("doc_id", "text", rest), ("rest",))
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(" \n\t\r")) == "")
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))
    columns = {c: F.col(f"rest.`{c}`") for c in docs.columns} | {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars}
    return cleaned.filter(F.coalesce(~emptied, F.lit(True))).select(*[columns[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_first_of_each_class(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents and their places in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
