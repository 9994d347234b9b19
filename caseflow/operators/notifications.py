"""Storage notifications: flattening, ingest triggers, delivery lag and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import decode_object_key
from caseflow.sources.landing import is_csv_key

CREATED_PREFIX = "ObjectCreated:"

EVENT_COLUMNS = (
    "delivery_id",
    "position",
    "delivered_at",
    "event_name",
    "event_time",
    "bucket",
    "object_key",
    "size_bytes",
    "sequencer",
)


def distinct_deliveries(events: DataFrame) -> DataFrame:
    """One row per delivery_id; re-deliveries are identical copies."""
    return events.dropDuplicates(["delivery_id"])


def flatten_records(deliveries: DataFrame) -> DataFrame:
    """One row per record of each delivery with its 1-based position and decoded key.
    Null or empty record lists give no rows."""
    exploded = deliveries.select(
        "delivery_id", "delivered_at", F.posexplode("records").alias("_pos", "r")
    )
    return exploded.select(
        "delivery_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "delivered_at",
        F.col("r.event_name").alias("event_name"),
        F.col("r.event_time").alias("event_time"),
        F.col("r.bucket").alias("bucket"),
        decode_object_key(F.col("r.object_key")).alias("object_key"),
        F.col("r.size_bytes").alias("size_bytes"),
        F.col("r.sequencer").alias("sequencer"),
    )


def is_created(event_name: str | Column) -> Column:
    c = F.col(event_name) if isinstance(event_name, str) else event_name
    return c.startswith(CREATED_PREFIX)


def created_records(events: DataFrame) -> DataFrame:
    """Creation records of every delivery, re-deliveries counted once."""
    return flatten_records(distinct_deliveries(events)).where(is_created("event_name"))


def created_keys(events: DataFrame) -> DataFrame:
    """Distinct (bucket, decoded object_key) that some creation notification names."""
    return created_records(events).select("bucket", "object_key").distinct()


def arrival_trigger(events: DataFrame) -> DataFrame:
    """Created '.csv' object versions that should start an ingest, once each."""
    records = flatten_records(events).where(is_created("event_name") & is_csv_key("object_key"))
    return records.groupBy("bucket", "object_key", "sequencer").agg(
        F.min("event_time").alias("first_event_time"),
        F.min("delivered_at").alias("first_delivered_at"),
    )


def event_delivery_lag(events: DataFrame) -> DataFrame:
    """Per delivery with records: record count, event time span and delivery lag."""
    rows = distinct_deliveries(events).where(F.size("records") > 0)
    times = F.transform("records", lambda r: r["event_time"])
    out = rows.select(
        "delivery_id",
        F.size("records").cast("int").alias("records"),
        F.array_min(times).alias("first_event_time"),
        F.array_max(times).alias("last_event_time"),
        "delivered_at",
    )
    lag = (F.unix_micros("delivered_at") - F.unix_micros("last_event_time")) / F.lit(1_000_000.0)
    return out.select("delivery_id", "records", "first_event_time", "last_event_time", lag.alias("lag_seconds"))


def duplicate_event_deliveries(events: DataFrame) -> DataFrame:
    """Delivery ids present in more than one row, with copy counts."""
    per_id = events.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("delivered_at").alias("delivered_at")
    )
    return per_id.where(F.col("copies") > 1)


def missing_arrival_events(files: DataFrame, events: DataFrame) -> DataFrame:
    """Stored objects with fewer creation notifications than landed versions."""
    versions = files.groupBy("bucket", "object_key").agg(F.count(F.lit(1)).alias("versions"))
    notified = created_records(events).groupBy("bucket", "object_key").agg(
        F.count_distinct("sequencer").alias("notified")
    )
    joined = versions.join(notified, ["bucket", "object_key"], "left").fillna(0, ["notified"])
    out = joined.where(F.col("notified") < F.col("versions"))
    return out.select(
        "bucket", "object_key", "versions", "notified", (F.col("versions") - F.col("notified")).alias("missing")
    )
