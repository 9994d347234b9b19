"""Reading the input tables of a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``folder`` (a file or a directory of parts)."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def case_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the landing CSV files, one per data record of each file version."""
    return read_table(spark, folder, "case_submissions")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of every object version written to the landing area."""
    return read_table(spark, folder, "landing_files")


def arrival_events(spark: SparkSession, folder: str) -> DataFrame:
    """Storage notifications as delivered, re-deliveries included."""
    return read_table(spark, folder, "arrival_events")


def landing_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bytes of landing CSV files that were not parsed upstream."""
    return read_table(spark, folder, "landing_blobs")
