"""Bursts of arriving files, so that one refresh can follow each burst instead of one each file."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseflow.functions import decode_object_key
from caseflow.operators.notifications import flatten_records, is_created
from caseflow.session import saved_table
from caseflow.sources.landing import is_csv_key
from caseflow.streaming.notifications import NOTIFICATION_SCHEMA, notification_stream

BURST_SCHEMA = "burst_start timestamp, burst_end timestamp, deliveries bigint, files bigint"


def mark_time(spark: SparkSession, ticks: str, instant: Column | None = None) -> None:
    """Tell the stream that reads the folder ``ticks`` what time it is; now by default.

    A burst is over when an hour has passed, also if nothing arrives any more. A tick is a
    notification without records, to be written after all earlier deliveries were read.
    """
    tick = spark.range(1).select(
        F.lit(None).cast("string").alias("delivery_id"),
        (F.current_timestamp() if instant is None else instant).alias("delivered_at"),
        F.lit(None).cast(StructType.fromDDL(NOTIFICATION_SCHEMA)["records"].dataType).alias("records"),
    )
    tick.write.mode("append").parquet(ticks)


def finished_bursts(deliveries: DataFrame, gap_seconds: int = 3600, lateness: str = "10 minutes") -> DataFrame:
    """Stream of bursts: deliveries that name a new '.csv' file, each less than the gap after the one before.

    Deliveries may come out of order by ``lateness``. A re-delivery carries the time of the
    first, so it is either among the remembered ones or too late to count.
    """
    starts_ingest = F.exists("records", lambda r: is_created(r["event_name"]) & is_csv_key(decode_object_key(r["object_key"])))
    # The condition names the time: Spark would otherwise drop ticks before they move the watermark.
    counted = deliveries.withWatermark("delivered_at", lateness).where(F.when(F.col("delivered_at").isNotNull(), starts_ingest))
    once = counted.select("delivery_id", "delivered_at").dropDuplicates(["delivery_id", "delivered_at"])
    # Sessions that touch are merged, so a delivery exactly one gap later must lie outside.
    # A stream's sessions need a key beside the time; every delivery has an id, so all share one.
    return once.groupBy(F.session_window("delivered_at", f"{gap_seconds * 1_000_000 - 1} microseconds"), F.col("delivery_id").isNull().alias("unnamed")).agg(
        F.min("delivered_at").alias("burst_start"), F.max("delivered_at").alias("burst_end"), F.count(F.lit(1)).alias("deliveries")
    )


def with_files(bursts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bursts with their number of distinct '.csv' files, looked up in all deliveries by the hour."""
    hour = lambda instant: F.date_trunc("hour", instant)
    hours = bursts.withColumn("hour", F.explode(F.sequence(hour("burst_start"), hour("burst_end"), F.expr("interval 1 hour"))))
    first, last = bursts.agg(F.min("burst_start"), F.max("burst_end")).first()
    between = F.col("delivered_at").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))
    records = flatten_records(deliveries.where(between)).where(is_created("event_name") & is_csv_key("object_key"))
    named = records.select("delivered_at", "bucket", "object_key", hour("delivered_at").alias("hour"))
    found = named.join(hours, "hour").where(F.col("delivered_at").between(F.col("burst_start"), F.col("burst_end")))
    files = found.select("burst_start", "burst_end", "deliveries", "bucket", "object_key").distinct()
    return files.groupBy("burst_start", "burst_end", "deliveries").agg(F.count(F.lit(1)).alias("files"))


def start_burst_reports(spark: SparkSession, source: str, ticks: str, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Report each burst of the notifications in ``source`` once, when it is over.

    Each micro-batch writes its own folder ``out_dir/batch=<number>``; one that runs again
    after a failure replaces it, so a restart neither loses nor doubles a burst.
    """

    def report(batch: DataFrame, number: int) -> None:
        bursts = saved_table(batch.select("burst_start", "burst_end", "deliveries"), "bursts")
        deliveries = batch.sparkSession.read.schema(NOTIFICATION_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        with_files(bursts, deliveries).write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch={number}"))

    stream = notification_stream(spark, source).unionByName(notification_stream(spark, ticks))
    writer = finished_bursts(stream).writeStream.foreachBatch(report).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def reported_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All bursts reported so far."""
    return spark.read.schema(BURST_SCHEMA).parquet(out_dir).select("burst_start", "burst_end", "deliveries", "files")
