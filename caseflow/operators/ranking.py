"""Counting and top-k ranking helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(count_col: str, item_col: str, partition: list[str] | None = None) -> Column:
    """1-based rank: count descending, then item ascending in binary order."""
    w = Window.orderBy(F.col(count_col).desc(), F.col(item_col).asc_nulls_first())
    if partition:
        w = w.partitionBy(*partition)
    return F.row_number().over(w)


def count_rows(rows: DataFrame, columns: list[str], name: str = "cases") -> DataFrame:
    """Rows per distinct combination of ``columns``, nulls as their own group.

    A hash aggregate with a map-side partial step, so a hot group is combined before the
    shuffle and never gathered into one task.
    """
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def top_k(
    counts: DataFrame,
    item_col: str,
    count_col: str,
    k: int,
    partition: list[str] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """The k items with the largest counts per partition (or overall), with their rank.

    Filtering on ``row_number() <= k`` lets Spark insert a group limit on each input
    partition before the shuffle, so only k rows per group and partition move.
    """
    ranked = counts.withColumn(rank_col, rank_by_count(count_col, item_col, partition))
    return ranked.where(F.col(rank_col) <= k)
