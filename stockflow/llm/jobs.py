"""The corpus operators over a folder of tables: documents, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (decontamination, divergence, guess_cost, licences, line_index, near_duplicates, packing, pair_grammar,
                           pivot_clusters, sentence_spans, toxicity)
from stockflow.session import work_root

WORD_TOKENIZER = "word_bpe_49k.json"
VECTOR_SIZE = 64


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with benchmark items, to keep test data out of training."""
    return decontamination.find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has too."""
    return sentence_spans.remove_repeated_spans(_table(spark, tables_dir, "documents"))


def distribution_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents, by how far they are from ordinary prose."""
    return divergence.judge_distributions(_table(spark, tables_dir, "documents"))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A classifier that never sees the fifth of the labels that is held out for testing."""
    return toxicity.train(docs, labels.filter(~_held_out()))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction for all documents."""
    docs = _table(spark, tables_dir, "documents")
    scored = toxicity.score(docs, train_toxicity(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts, and the spans as text with a digest for comparing runs."""
    found = guess_cost.find_secrets(_table(spark, tables_dir, "documents"), tokenizer_path())

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "password")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        of("password").alias("n_password"), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.tokenize_pieces(docs, tokenizer_path())
    pieces = packing.stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(pieces)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def near_duplicates_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of all documents."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def licence_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the licence they are, if any, and the licence notices in them."""
    return licences.find_licences(_table(spark, tables_dir, "documents"))


def without_shared_lines(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """docs without the lines that many of them share, by an index built over them."""
    index = line_index.insert_documents(docs, None, work_root(docs.sparkSession, "line-index"))
    return line_index.drop_shared_lines(docs, index, carry)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of all documents and a digest of the text that is left without shared lines."""
    cleaned = without_shared_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole vector among the embeddings."""
    return pivot_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"), VECTOR_SIZE)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from the compressed files they were written to."""
    folder = f"{work_root(spark, 'token-files')}/ids"
    pair_grammar.write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return pair_grammar.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
