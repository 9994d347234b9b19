"""Dense surrogate keys: members numbered 1..N in ascending order, null first.

Keys follow binary (code point) order of the member values, so they depend only on the
member set, never on row order or partitioning. Keys are 32-bit integers; with ANSI mode
on, a dimension of more than 2,147,483,647 members fails instead of wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Above this many members the numbering runs range-partitioned instead of in one task.
SINGLE_TASK_MEMBERS = 2_000_000


def _order(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def number_in_one_task(members: DataFrame, order: list[str], key: str) -> DataFrame:
    """Number distinct members with one global window.

    The window runs after ``distinct``, over the member set only, never over case rows;
    a dimension of categorical values fits one task.
    """
    return members.withColumn(key, F.row_number().over(Window.orderBy(*_order(order))))


def number_by_ranges(members: DataFrame, order: list[str], key: str, partitions: int) -> DataFrame:
    """Number distinct members across many tasks.

    Members are range-partitioned on the order columns and checkpointed to the shared
    folder, so the sampled range bounds stay fixed. Each range is numbered locally; the
    per-range counts (one row per range, a bounded table) give running offsets that are
    broadcast and added.
    """
    ranged = (
        members.repartitionByRange(partitions, *_order(order))
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*_order(order)))
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
    return numbered.withColumn(key, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_range", "_local", "_offset"
    )


def number_members(
    members: DataFrame,
    order: list[str],
    key: str,
    *,
    method: str = "window",
    partitions: int | None = None,
) -> DataFrame:
    """Give distinct ``members`` a dense key ``key``.

    ``method`` is 'window' (one task), 'ranges' (distributed) or 'auto', which counts the
    members and picks 'ranges' above SINGLE_TASK_MEMBERS.
    """
    if method == "auto":
        count = members.count()
        method = "ranges" if count > SINGLE_TASK_MEMBERS else "window"
        partitions = partitions or max(1, count // SINGLE_TASK_MEMBERS + 1) * 4
    if method == "window":
        return number_in_one_task(members, order, key)
    if method == "ranges":
        parts = partitions or int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return number_by_ranges(members, order, key, parts)
    raise ValueError(f"unknown numbering method {method!r}")
