"""Small building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.text import match_key
from stockflow.sources.schemas import MONEY_SUM


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as decimal(22,2), 0 instead of null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def count_sum(c: Column | str) -> Column:
    """Sum of an integer column as bigint, 0 instead of null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("long")), F.lit(0)).cast("long")


def name_groups(groups: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Replace the text key of grouped rows by the first spelling of the group by code point.

    The least text of a group can't be kept in a hash aggregate and would have
    all rows sorted, so spellings are made distinct first, which leaves few.
    """
    spellings = rows.select(column).distinct().groupBy(match_key(column).alias("_key")).agg(F.min(column).alias(column))
    named = groups.join(spellings, F.col("key").eqNullSafe(F.col("_key")))
    return named.select(column, *[c for c in groups.columns if c != "key"])


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered from 1.

    orderBy + limit plans as a per-partition top-k followed by a merge of at
    most k rows per partition; the numbering runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def rank_rows(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Number every row of a small aggregated result (one row per category,
    date or role) in a total order, from 1."""
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def stack_rows(*frames: DataFrame) -> DataFrame:
    """Union one-row aggregates with disjoint columns and collapse them into one row."""
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
