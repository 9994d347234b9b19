"""Approximate summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.ranking import count_rows
from caseflow.schema import AGENCY, PROMPT, TYPE

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_agencies(trusted: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct agencies per non-null type, plus a null-type row for all rows.

    Both levels come from one scan through grouping sets; sketches merge map-side.
    """
    grouped = trusted.groupingSets([[TYPE], []], TYPE).agg(
        F.approx_count_distinct(AGENCY, rsd).alias("agencies_estimate"), F.grouping_id().alias("_gid")
    )
    kept = grouped.where((F.col("_gid") == 1) | F.col(TYPE).isNotNull())
    return kept.select(TYPE, F.col("agencies_estimate").cast("long"))


def approx_top_agencies(trusted: DataFrame, support: float = 0.01) -> DataFrame:
    """Agencies holding at least ``support`` of the cases with a known agency.

    Counts come from a partial hash aggregate (map-side combined), which is exact and so
    well within the allowed error; only the agencies over the threshold are returned.
    """
    named = trusted.where(F.col(AGENCY).isNotNull())
    counts = count_rows(named, [AGENCY], "cases_estimate")
    total = named.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("cases_estimate") >= total * F.lit(support)).select(
        AGENCY, F.col("cases_estimate").cast("long")
    )


def approx_text_length_quantiles(
    trusted: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile letter length per type.

    The percentiles are values that occur in the group.
    """
    rows = trusted.where(F.col(PROMPT).isNotNull() & F.col(TYPE).isNotNull())
    agg = rows.groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.length(PROMPT), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        TYPE,
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
