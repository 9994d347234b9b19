"""The batch refresh from a landing area that keeps every version of its CSV files.

A file version lies below ``landing_file=<key>/landed_at=<instant>/``, as Spark writes a
table partitioned by these columns; the names of the files in there don't matter.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.star import denormalize
from caseflow.plans.stages import REFINED_DIR, end_to_end_refresh
from caseflow.schema import DIM_AGENCY, DIM_TYPE, FACT, LANDING_COLUMNS
from caseflow.session import broadcast_within, row_bytes, saved_table, use_utc
from caseflow.sources.csv_bytes import schema_check
from caseflow.sources.landing import MAX_VERSION_LIST_BYTES, is_csv_key
from caseflow.sources.landing_csv import file_headers, header_names, read_by_header
from caseflow.sources.layers import read_star, write_layer

REJECTED_DIR = "rejected_files"
VERSION_FOLDERS = "landing_file string, landed_at timestamp"


def check_files(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Each file with its ``status`` ('ok' or 'rejected') and, if rejected, the ``reason``.

    Rejected are files that lack a column the refresh needs, or hold a record with more
    fields than the header.
    """
    spark = headers.sparkSession
    lines = [row[0] for row in headers.select("header_line").distinct().collect()]
    parsed = F.broadcast(spark.createDataFrame([(line, header_names(line)) for line in lines], "header_line string, header array<string>"))
    long_records = rows.where("too_long").groupBy("csv_file").agg(F.count(F.lit(1)).alias("long_records"))
    files = headers.join(parsed, "header_line").join(long_records, "csv_file", "left").fillna(0, ["long_records"])
    checked = schema_check(files.withColumnRenamed("csv_file", "object_key")).drop("landed_at").withColumnRenamed("object_key", "csv_file")
    missing = F.when(F.size("missing_required") > 0, F.concat(F.lit("missing column(s): "), F.array_join("missing_required", ", ")))
    too_long = F.when(F.col("long_records") > 0, F.format_string("%d record(s) longer than the header", "long_records"))
    reason = F.when(F.col("status") == "rejected", F.concat_ws("; ", missing, too_long))
    return headers.join(checked, "csv_file").select("csv_file", "landing_file", "landed_at", "status", reason.alias("reason"))


def files_in_force(files: DataFrame) -> DataFrame:
    """The accepted files of each key's latest accepted version.

    A rejected rewrite leaves the version before it in force.
    """
    accepted = files.where("status = 'ok'")
    latest = accepted.groupBy("landing_file").agg(F.max("landed_at").alias("landed_at"))
    return accepted.join(latest, ["landing_file", "landed_at"], "left_semi").select("csv_file")


def refresh_landing_area(spark: SparkSession, landing_dir: str, out_root: str, run_ts: str, transform_ts: str) -> DataFrame:
    """Rebuild all layers from the '.csv' files of a landing area; returns the stored cases with their names.

    Writes the rejected files with their reasons, the raw, trusted and refined layers and both
    quality reports below ``out_root``; later stages don't run after one that fails. Each
    file's header binds its columns, so their order doesn't matter and others are ignored.
    """
    use_utc(spark)
    headers = file_headers(spark, landing_dir, VERSION_FOLDERS)
    headers = saved_table(headers.where(is_csv_key("landing_file")), "landing_headers")
    rows = saved_table(read_by_header(spark, headers, LANDING_COLUMNS, landing_dir, VERSION_FOLDERS), "landing_records")
    files = saved_table(check_files(headers, rows), "checked_files")
    write_layer(files.where("status = 'rejected'").select("landing_file", "landed_at", "reason"), posixpath.join(out_root, REJECTED_DIR))
    loaded = files_in_force(files)
    small = broadcast_within(loaded, row_bytes(loaded), MAX_VERSION_LIST_BYTES)
    end_to_end_refresh(spark, rows.join(small, "csv_file", "left_semi"), out_root, run_ts, transform_ts)
    star = read_star(spark, posixpath.join(out_root, REFINED_DIR))
    return denormalize(star[FACT], star[DIM_TYPE], star[DIM_AGENCY])
