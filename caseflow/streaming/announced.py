"""Ingest started by storage notifications: each loads the landing file it names."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators.notifications import flatten_records, is_created
from caseflow.operators.profile import raw_quality_reports
from caseflow.plans.upsert import VERSION_COLUMN, load_versions, stored_table
from caseflow.session import broadcast_within, row_bytes, saved_table
from caseflow.sources.landing import MAX_VERSION_LIST_BYTES, csv_rows, is_csv_key


def announced_files(deliveries: DataFrame) -> DataFrame:
    """Each '.csv' file that a creation record names, with its latest delivery.

    Every record of a delivery counts; the bucket plays no part. Re-deliveries and the way
    records are spread over deliveries change nothing.
    """
    records = flatten_records(deliveries).where(is_created("event_name") & is_csv_key("object_key"))
    return records.groupBy(F.col("object_key").alias("landing_file")).agg(F.max("delivered_at").alias("delivered_at"))


def versions_at_delivery(landing: DataFrame, files: DataFrame) -> DataFrame:
    """The version of each file that its delivery finds: the latest that had landed by then."""
    versions = landing.select("landing_file", "landed_at").distinct()
    found = versions.join(files, "landing_file").where(F.col("landed_at") <= F.col("delivered_at"))
    return found.groupBy("landing_file").agg(F.max("landed_at").alias("landed_at"))


def start_announced_ingest(
    deliveries: DataFrame, landing: DataFrame, table_dir: str, reports_dir: str, checkpoint_dir: str, once: bool = True, buckets: int = 64
) -> StreamingQuery:
    """Load every announced file from a stream of notifications into the raw table at ``table_dir``.

    A load replaces all rows of its file. A later delivery never finds an older version, so
    the newest version that any delivery found stays, in whatever order they are read, and
    a micro-batch that runs again after a failure changes nothing. Each micro-batch writes
    ``reports_dir/batch=<number>``: a quality report for every file it loaded, one JSON
    document in each line.
    """

    def load(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        files = saved_table(announced_files(batch), "announced_files")
        if files.isEmpty():
            return
        files = broadcast_within(files, row_bytes(files), MAX_VERSION_LIST_BYTES)
        found = saved_table(versions_at_delivery(csv_rows(landing), files), "announced_versions")
        load_versions(spark, landing, found, table_dir, buckets)
        stored = stored_table(spark, table_dir)
        if stored is not None:
            # Read from the table, so that a batch that broke off before its reports writes them too.
            loaded = stored.join(found.withColumnRenamed("landed_at", VERSION_COLUMN), ["landing_file", VERSION_COLUMN], "left_semi")
            raw_quality_reports(loaded, "landing_file").write.mode("overwrite").json(posixpath.join(reports_dir, f"batch={number}"))

    writer = deliveries.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
