"""Small daily summaries that answer distinct counts for any period without the cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions import parse_instant
from caseflow.schema import AGENCY, INGESTED_AT, TYPE

# Log2 of a sketch's registers: a standard error of 0.8 percent in at most 16 KB.
SKETCH_SIZE = 14


def daily_agency_sketches(trusted: DataFrame) -> DataFrame:
    """One mergeable sketch of the distinct agencies for each UTC load day and case type, null included."""
    day = F.to_date(parse_instant(INGESTED_AT)).alias("day")
    return trusted.groupBy(day, TYPE).agg(F.hll_sketch_agg(AGENCY, SKETCH_SIZE).alias("agencies"))


def distinct_agencies(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct agencies in each period (from_day, to_day, both included), for each type and for all.

    The row of all cases has a null type and counts cases without a type too. ``periods`` is
    a short table, which is sent to all tasks; a period without cases gives no row.
    """
    within = summaries.join(F.broadcast(periods), F.col("day").between(F.col("from_day"), F.col("to_day")))
    merged = lambda rows, *by: rows.groupBy("from_day", "to_day", *by).agg(F.hll_union_agg("agencies").alias("agencies"))
    of_types = merged(within.where(F.col(TYPE).isNotNull()), TYPE)
    of_all = merged(within).withColumn(TYPE, F.lit(None).cast("string"))
    return of_types.unionByName(of_all).select("from_day", "to_day", TYPE, F.hll_sketch_estimate("agencies").cast("double").alias("agencies_estimate"))


def month_periods(summaries: DataFrame) -> DataFrame:
    """All periods of whole months between the first and the last summarised day."""
    span = summaries.agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last")).where("first IS NOT NULL")
    starts = span.select("last", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("from_day"))
    ends = starts.select("from_day", F.explode(F.expr("sequence(from_day, last, interval 1 month)")).alias("to_month"))
    return ends.select("from_day", F.last_day("to_month").alias("to_day"))
