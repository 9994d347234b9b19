"""Queries see the input as it is when they run; boundary cases with hand-written results."""

import os
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseflow.operators import dashboard, learn
from caseflow.operators.star import build_star
from caseflow.plans import queries, upsert
from caseflow.session import new_work_dir
from caseflow.sources import tables
from caseflow.streaming import ingest, notifications

CASE = f"{dashboard.TYPE} string, {dashboard.AGENCY} string"


def test_files_added_by_others_count_in_the_next_query(spark, folders, tmp_path):
    folder = tmp_path / "case_submissions.parquet"
    folder.mkdir()
    source = os.path.join(folders["sf0.001"], "case_submissions.parquet")
    table = pq.read_table(source)
    pq.write_table(table, folder / "part-0.parquet")
    before = queries.headline_kpis(spark, str(tmp_path)).first()["total_cases"]
    more = table.slice(0, 7).to_pandas().assign(landing_file="2026/05/01/new.csv", landed_at=table["landed_at"][0].as_py())
    table.from_pandas(more, schema=table.schema).validate()
    pq.write_table(table.from_pandas(more, schema=table.schema), folder / "part-1.parquet")
    assert queries.headline_kpis(spark, str(tmp_path)).first()["total_cases"] == before + 7
    assert queries.star_denormalize(spark, str(tmp_path)).count() == before + 7


def test_figures_from_a_written_star_equal_those_from_trusted_rows(spark, folders):
    trusted = queries.trusted_rows(spark, folders["odd"])
    from_star = dashboard.star_case_rows(build_star(trusted).tables())
    from_rows = dashboard.case_rows(trusted)
    assert sorted(map(repr, from_star.collect())) == sorted(map(repr, from_rows.collect()))


def test_snapshot_of_no_cases_and_of_a_type_named_like_the_option(spark):
    empty = {r["item"]: r["value"] for r in dashboard.dashboard_snapshot(spark.createDataFrame([], CASE)).collect()}
    assert empty == {"total_cases": 0, "types": 0, "agencies": 0}
    d = spark.createDataFrame([("Todos", "A")] * 2 + [("Elogio", "B")] * 3, CASE)
    top = [(r["item"], r["value"], r["rank"]) for r in dashboard.dashboard_snapshot(d).where("section = 'top_agency' and filter = 'Todos'").collect()]
    assert sorted(top) == [("A", 2.0, 1), ("A", 2.0, 2), ("B", 3.0, 1)]


@pytest.mark.parametrize("profiles", [["Elogio"] * 5 + ["Denúncia"], ["Elogio"], ["Elogio", "Denúncia", "Sugestão", "Elogio", "Reclamação", "Solicitação"]])
def test_no_cluster_is_empty(spark, profiles):
    d = spark.createDataFrame([(kind, f"agency {i}") for i, kind in enumerate(profiles) for _ in range(20)], CASE)
    rows = learn.agency_profile_clusters(d).collect()
    assert len(rows) == len(profiles)
    assert {r["cluster"] for r in rows} == set(range(1, min(4, len(profiles)) + 1))


def test_classifier_without_training_rows_predicts_nothing(spark):
    rows = [("carta", "Elogio", "2026-06-01T00:00:00.000000+00:00")] * 3
    trusted = spark.createDataFrame(rows, f"{learn.PROMPT} string, {learn.TYPE} string, {learn.INGESTED_AT} string")
    found = {tuple(r) for r in learn.case_type_classifier(trusted, new_work_dir(spark, "test_model")).collect()}
    assert found == {(name, 3 if name == "Elogio" else 0, 0, 0) for name, _ in learn.CASE_TYPES}


def test_old_notification_files_are_read(spark, folders, tmp_path):
    source = os.path.join(folders["sf0.001"], "arrival_events.parquet")
    for name, days in (("old", 10), ("new", 0)):
        shutil.copy(source, tmp_path / f"{name}.parquet")
        at = (datetime.now() - timedelta(days=days)).timestamp()
        os.utime(tmp_path / f"{name}.parquet", (at, at))
    out = new_work_dir(spark, "test_notifications")
    stream = notifications.notification_stream(spark, str(tmp_path)).select("delivery_id")
    ingest.run_to_end(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_cp").trigger(availableNow=True).start())
    assert spark.read.parquet(out).count() == 2 * spark.read.parquet(source).count()


def test_merge_takes_long_keys_and_rejects_unreadable_tables(spark, folders, tmp_path):
    rows = tables.case_submissions(spark, folders["sf0.001"]).limit(5)
    long_key = rows.withColumn("landing_file", F.lit("x" * 1000 + ".csv"))
    table = new_work_dir(spark, "test_long_keys")
    upsert.merge_file_versions(spark, long_key, table)
    assert upsert.read_upserted(spark, table).select("landing_file").distinct().first()[0] == "x" * 1000 + ".csv"
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"made up, not a table")
    with pytest.raises(Exception):
        upsert.merge_file_versions(spark, rows, str(tmp_path / "broken"))
    assert (tmp_path / "broken" / "part-0.parquet").read_bytes() == b"made up, not a table"
