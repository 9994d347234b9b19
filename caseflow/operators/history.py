"""The life of every landed case row over the rewrites of its file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import null_if_token
from caseflow.functions.text import token_array
from caseflow.schema import LANDING_COLUMNS
from caseflow.session import broadcast_within, row_bytes
from caseflow.sources.landing import MAX_VERSION_LIST_BYTES, csv_rows

ROW = ["landing_file", *LANDING_COLUMNS]


def case_row_history(landing: DataFrame) -> DataFrame:
    """One row for each unbroken stretch of file versions that hold the same case row.

    Equal rows of a version are numbered by ``copy`` and live on by that number. valid_from
    is when the stretch's first version landed, valid_to when the next version without the
    row did; it is null for current rows. A row that comes back has two stretches. Rows are
    compared in all landing columns after null tokens became null.
    """
    rows = csv_rows(landing)
    order = Window.partitionBy("landing_file").orderBy("landed_at")
    versions = rows.select("landing_file", "landed_at").distinct()
    numbered = versions.select("*", F.row_number().over(order).alias("version"), F.lead("landed_at").over(order).alias("next_landed_at"))
    numbered = broadcast_within(numbered, row_bytes(numbered), MAX_VERSION_LIST_BYTES)
    tokens = token_array()
    clean = rows.select("landing_file", "landed_at", *[null_if_token(c, tokens).alias(c) for c in LANDING_COLUMNS])
    copies = clean.groupBy(*ROW, "landed_at").agg(F.count(F.lit(1)).cast("int").alias("copies")).join(numbered, ["landing_file", "landed_at"])
    each = copies.select(*ROW, "version", "landed_at", "next_landed_at", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    # In consecutive versions, the version and the place among a row's versions rise together.
    place = F.row_number().over(Window.partitionBy(*ROW, "copy").orderBy("version"))
    stretches = each.withColumn("stretch", F.col("version") - place).groupBy(*ROW, "copy", "stretch")
    lived = stretches.agg(F.min("landed_at").alias("valid_from"), F.max_by("next_landed_at", "version").alias("valid_to"))
    return lived.select(*ROW, "copy", "valid_from", "valid_to")


def rows_valid_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The case rows that were current at an instant, in landing columns."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*ROW)
