"""Landing rows: the records of the CSV files that reached the landing area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.session import broadcast_within

CSV_SUFFIX = ".csv"

# Largest version list broadcast to select file versions where the case rows are read.
# One entry is a key and an 8-byte instant; a million keys of 100 bytes take about 108 MB.
MAX_VERSION_LIST_BYTES = 256 * 1024 * 1024


def is_csv_key(key: str | Column) -> Column:
    """True for object keys that start an ingest: ending in '.csv', case-sensitive."""
    key = F.col(key) if isinstance(key, str) else key
    return key.endswith(CSV_SUFFIX)


def csv_rows(rows: DataFrame) -> DataFrame:
    """Landing rows of '.csv' files only."""
    return rows.where(is_csv_key("landing_file"))


def current_versions(rows: DataFrame) -> DataFrame:
    """The latest version of each landing file, as (landing_file, landed_at)."""
    return rows.groupBy("landing_file").agg(F.max("landed_at").alias("landed_at"))


def rows_of_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows that belong to the given file versions, repeated rows kept.

    The version list holds one row per file, so it is computed once and its exact size
    measured. Up to MAX_VERSION_LIST_BYTES it is broadcast and the case rows are filtered
    where they are read, without moving their texts. A larger list is joined by a
    shuffle, where adaptive execution splits a file that holds a large share of rows.
    """
    row_bytes = F.coalesce(F.octet_length("landing_file"), F.lit(0)) + F.lit(8)
    small = broadcast_within(versions, row_bytes, MAX_VERSION_LIST_BYTES)
    return rows.join(small, ["landing_file", "landed_at"], "left_semi")


def current_landing_rows(rows: DataFrame) -> DataFrame:
    """Rows of the latest version of every '.csv' landing file."""
    csv = csv_rows(rows)
    return rows_of_versions(csv, current_versions(csv))
