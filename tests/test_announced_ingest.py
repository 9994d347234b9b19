"""The notification-driven ingest: restarts, order of reading, and a report for each file."""

import datetime as dt
import posixpath
from collections import Counter

from caseflow.plans import queries, upsert
from caseflow.session import new_work_dir
from caseflow.sources import tables
from caseflow.sources.landing import csv_rows
from caseflow.streaming import announced, ingest, notifications

AT = dt.datetime(2026, 3, 1, 12)
LANDING = "landing_file string, landed_at timestamp, tipo_manifestacao string, assunto string"


def delivery(spark, source, number, hours, *keys):
    """Append one made-up notification to the log."""
    records = [("ObjectCreated:Put", AT, "b", key, 1, "s") for key in keys]
    row = [(f"d{number}", AT + dt.timedelta(hours=hours), records)]
    spark.createDataFrame(row, notifications.NOTIFICATION_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_restarts_and_late_deliveries(spark):
    root = new_work_dir(spark, "announced")
    source, table, reports, checkpoint = (posixpath.join(root, n) for n in ("log", "raw", "reports", "_checkpoint"))
    versions = [("a+b c.csv", 0, "old"), ("a+b c.csv", 5, "new"), ("a+b c.csv", 50, "too late"), ("x.csv", 4, "x"), ("x.csv", 4, "x"), ("never.csv", 0, "n"), ("x.txt", 0, "t")]
    landing = spark.createDataFrame([(k, AT + dt.timedelta(hours=h), "Elogio", s) for k, h, s in versions], LANDING)

    def run():
        stream = notifications.notification_stream(spark, source)
        ingest.run_to_end(announced.start_announced_ingest(stream, landing, table, reports, checkpoint, buckets=3))
        return Counter((r["landing_file"], r["assunto"]) for r in upsert.read_upserted(spark, table).collect())

    delivery(spark, source, 1, 2, "x.csv")  # arrives before the file has landed
    assert run() == {}
    delivery(spark, source, 2, 6, "x.txt", "x.csv", "a%2Bb+c.csv", "gone.csv")
    expected = {("x.csv", "x"): 2, ("a+b c.csv", "new"): 1}
    assert run() == expected
    delivery(spark, source, 3, 1, "a%2Bb+c.csv")  # an earlier delivery, read later
    delivery(spark, source, 2, 6, "x.txt", "x.csv", "a%2Bb+c.csv", "gone.csv")  # delivered again
    assert run() == expected and run() == expected
    found = {r["landing_file"]: r for r in spark.read.json(reports).collect()}
    assert {k: r["total_rows"] for k, r in found.items()} == {"x.csv": 2, "a+b c.csv": 1}
    assert found["x.csv"]["null_counts"]["prompt"] == 2 and found["x.csv"]["tipo_manifestacao_dist"]["Elogio"] == 2


def test_everything_in_one_batch_equals_one_file_at_a_time(spark, folders):
    landing = csv_rows(tables.case_submissions(spark, folders["sf0.001"]))
    root = new_work_dir(spark, "announced")
    halves = tables.arrival_events(spark, folders["sf0.001"]).randomSplit([1.0, 1.0], seed=3)
    for part in reversed(halves):
        part.write.mode("append").parquet(posixpath.join(root, "log"))
        stream = notifications.notification_stream(spark, posixpath.join(root, "log"))
        ingest.run_to_end(announced.start_announced_ingest(stream, landing, *(posixpath.join(root, n) for n in ("raw", "reports", "_checkpoint"))))
    found = Counter(map(tuple, upsert.read_upserted(spark, posixpath.join(root, "raw")).collect()))
    assert found == Counter(map(tuple, queries.event_driven_ingest(spark, folders["sf0.001"]).collect()))
