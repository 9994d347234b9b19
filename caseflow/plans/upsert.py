"""Incremental raw load: each landed file version replaces the earlier rows of its file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caseflow.functions import instant_text
from caseflow.operators.layers import to_raw
from caseflow.schema import RAW_COLUMNS
from caseflow.session import saved_table
from caseflow.sources.landing import csv_rows, current_versions, rows_of_versions

VERSION_COLUMN = "_landed_at"
BUCKET_COLUMN = "_bucket"


def stored_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table as it is, or None if there is none; any other fault is raised."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def bucket_of(key: str, buckets: int) -> Column:
    """The part of the table that holds a file's rows."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def newer_versions(spark: SparkSession, versions: DataFrame, table_dir: str) -> DataFrame:
    """The given (landing_file, landed_at) versions that are newer than what the table holds of their file."""
    stored = stored_table(spark, table_dir)
    if stored is None:
        return versions
    known = stored.groupBy("landing_file").agg(F.max(VERSION_COLUMN).alias("_stored_at"))
    newer = F.col("_stored_at").isNull() | (F.col("landed_at") > F.col("_stored_at"))
    return versions.join(known, "landing_file", "left").where(newer).select(versions.columns)


def replace_files(spark: SparkSession, rows: DataFrame, files: DataFrame, table_dir: str, buckets: int = 64) -> None:
    """Replace all that the table at ``table_dir`` holds of ``files`` (column landing_file) with ``rows``.

    ``rows`` have their landing_file, the version in VERSION_COLUMN and at least one row for
    each of ``files``. The table has a fixed number of partitions by hash of landing_file,
    whatever the number of files and the length of their keys; ``buckets`` must stay the same
    for one table. Only partitions with such a file are written anew, through a copy in the
    shared folder.
    """
    stored = stored_table(spark, table_dir)
    merged = rows.withColumn(BUCKET_COLUMN, bucket_of("landing_file", buckets))
    if stored is not None:
        touched = files.select(bucket_of("landing_file", buckets).alias(BUCKET_COLUMN)).distinct()
        kept = stored.join(F.broadcast(touched), BUCKET_COLUMN, "left_semi").join(files, "landing_file", "left_anti")
        merged = saved_table(merged.unionByName(kept), "merged_files")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COLUMN).parquet(table_dir)
    spark.catalog.refreshByPath(table_dir)


def merge_file_versions(spark: SparkSession, landing: DataFrame, table_dir: str, buckets: int = 64) -> None:
    """Merge landing rows into the raw table at ``table_dir`` by source file.

    Of the versions in ``landing``, the latest of each '.csv' file replaces the stored rows
    of its file unless those are newer. Applying the same versions again changes nothing.
    """
    csv = csv_rows(landing)
    load_versions(spark, csv, current_versions(csv), table_dir, buckets)


def load_versions(spark: SparkSession, landing: DataFrame, versions: DataFrame, table_dir: str, buckets: int = 64) -> DataFrame:
    """Load the rows of the given versions, one of each file, unless the table has them or newer ones.

    Returns the versions that were loaded.
    """
    loaded = saved_table(newer_versions(spark, versions, table_dir), "merged_versions")
    if loaded.isEmpty():
        return loaded
    applied = rows_of_versions(landing, loaded)
    raw = to_raw(applied, instant_text("landed_at"), keep=("landing_file", "landed_at")).withColumnRenamed("landed_at", VERSION_COLUMN)
    replace_files(spark, raw, loaded, table_dir, buckets)
    return loaded


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged raw table: landing_file, then the raw-layer columns; no rows if nothing was loaded."""
    columns = ("landing_file", *RAW_COLUMNS)
    stored = stored_table(spark, table_dir)
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)) if stored is None else stored.select(*columns)
