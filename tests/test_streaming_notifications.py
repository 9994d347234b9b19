"""De-duplicating storage notifications in a stream, across a restart.

The deliveries are made up for the test.
"""

import datetime as dt
import posixpath

from caseflow.session import new_work_dir
from caseflow.streaming import ingest, notifications

SCHEMA = notifications.NOTIFICATION_SCHEMA
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def record(key, seq, name="ObjectCreated:Put"):
    return (name, T0, "bucket", key, 10, seq)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_redeliveries_are_dropped_across_restarts(spark):
    root = new_work_dir(spark, "test_notifications")
    source, out, cp = (posixpath.join(root, p) for p in ("incoming", "records", "_cp"))
    first = [
        ("d1", T0, [record("a+b%2Bc.csv", "01"), record("pasta/%C3%93rg%C3%A3o.csv", "02")]),
        ("d2", T0, []),
        ("d3", T0, None),
    ]
    deliveries(spark, first).write.mode("append").parquet(source)
    query = notifications.start_record_sink(
        notifications.deduplicated_records(notifications.notification_stream(spark, source)), out, cp
    )
    ingest.run_to_end(query)
    again = [
        ("d1", T0, [record("a+b%2Bc.csv", "01"), record("pasta/%C3%93rg%C3%A3o.csv", "02")]),  # re-delivery
        ("d4", T0 + dt.timedelta(hours=5), [record("x.csv.tmp", "03", "ObjectRemoved:Delete")]),
    ]
    deliveries(spark, again).write.mode("append").parquet(source)
    query = notifications.start_record_sink(
        notifications.deduplicated_records(notifications.notification_stream(spark, source)), out, cp
    )
    ingest.run_to_end(query)
    rows = sorted((r["delivery_id"], r["position"], r["object_key"]) for r in spark.read.parquet(out).collect())
    assert rows == [("d1", 1, "a b+c.csv"), ("d1", 2, "pasta/Órgão.csv"), ("d4", 1, "x.csv.tmp")]
