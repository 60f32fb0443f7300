"""Tables stored in buckets by a key, so that two of them join without moving their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_buckets(df: DataFrame, table: str, folder: str, key: str, buckets: int) -> DataFrame:
    """Write df to a new folder, dealt by `key` and sorted in each bucket, and return it as a table.

    Tables with the same number of buckets join on their keys bucket by bucket. That pays
    for line tables that are joined again and again; it needs a catalog, which knows the table as `table`.
    """
    spark = df.sparkSession
    dealt = df.repartition(buckets, key)  # one file per bucket
    dealt.write.format("parquet").option("path", folder).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return spark.table(table)
