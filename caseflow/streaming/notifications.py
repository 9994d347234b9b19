"""Streaming flattening of storage notifications with re-deliveries dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators.notifications import EVENT_COLUMNS, flatten_records
from caseflow.streaming.ingest import SEEN_FILE_MEMORY

NOTIFICATION_SCHEMA = (
    "delivery_id string, delivered_at timestamp, records array<struct<event_name:string,"
    "event_time:timestamp,bucket:string,object_key:string,size_bytes:bigint,sequencer:string>>"
)


def notification_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered notifications from Parquet files, of any age."""
    reader = (
        spark.readStream.schema(NOTIFICATION_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", SEEN_FILE_MEMORY)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def deduplicated_records(deliveries: DataFrame) -> DataFrame:
    """One row per record of each distinct delivery.

    The delivery ids seen so far are streaming state kept in the checkpoint, so a
    re-delivery is dropped however late it comes, across restarts.
    """
    return flatten_records(deliveries.dropDuplicates(["delivery_id"])).select(*EVENT_COLUMNS)


def start_record_sink(records: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append flattened records to their own Parquet directory."""
    writer = (
        records.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
