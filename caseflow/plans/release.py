"""Public table of case counts in which no rare combination singles out a citizen."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import parse_instant
from caseflow.operators.ranking import count_rows
from caseflow.schema import AGENCY, INGESTED_AT, SUBJECT, TYPE
from caseflow.session import saved_table, use_utc
from caseflow.sources.layers import read_layer, write_layer

RELEASE_DIR = "case_counts"
REPORT_DIR = "withheld_cases"

COMBINATION = ["load_month", TYPE, AGENCY, SUBJECT]

# What rare combinations lose, one step after the other.
WITHHELD = {"subject": [SUBJECT], "agency and subject": [AGENCY, SUBJECT]}


def release_case_counts(spark: SparkSession, trusted: DataFrame, out_root: str, least_cases: int = 5) -> DataFrame:
    """Write and return the cases of each month, type, agency and subject, all of at least ``least_cases``.

    Combinations below that lose their subject; those still below it, their agency too; what
    remains below it is left out. A withheld value counts with the missing ones.
    ``out_root/withheld_cases`` tells how many cases each step changed or left out. Cases are
    counted once; the steps add up counts.
    """
    use_utc(spark)
    cases = trusted.select(F.trunc(parse_instant(INGESTED_AT), "month").alias("load_month"), TYPE, AGENCY, SUBJECT)
    counts = saved_table(count_rows(cases, COMBINATION), "case_counts")
    rare = F.col("cases") < least_cases
    report = []
    for name, columns in WITHHELD.items():
        known = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
        report.append(_cases_where(counts, rare & known, f"{name} withheld"))
        hidden = counts.withColumns({c: F.when(~rare, F.col(c)) for c in columns})
        counts = saved_table(hidden.groupBy(*COMBINATION).agg(F.sum("cases").alias("cases")), "coarser_counts")
    report.append(_cases_where(counts, rare, "left out"))
    write_layer(counts.where(~rare), posixpath.join(out_root, RELEASE_DIR))
    write_layer(reduce(DataFrame.unionByName, report).coalesce(1), posixpath.join(out_root, REPORT_DIR))
    return read_layer(spark, posixpath.join(out_root, RELEASE_DIR))


def _cases_where(counts: DataFrame, condition, step: str) -> DataFrame:
    return counts.agg(F.coalesce(F.sum(F.when(condition, F.col("cases"))), F.lit(0)).alias("cases")).select(F.lit(step).alias("step"), "cases")
