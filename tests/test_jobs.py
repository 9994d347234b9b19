"""Batch stages, the end-to-end refresh, the by-file merge and the SQL catalog."""

import glob
import json
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from caseflow.operators.layers import MissingColumnsError
from caseflow.plans import queries, stages, upsert
from caseflow.session import new_work_dir
from caseflow.sources import catalog, tables
from caseflow.sources.layers import write_star
from caseflow.operators.star import build_star

RUN_TS = "2026-07-01T00:00:00+00:00"
TRANSFORM_TS = "2026-07-01T00:10:00+00:00"


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_raw_stage_writes_layer_and_report(spark, folders):
    out = new_work_dir(spark, "test_raw")
    landing = queries.landing_rows(spark, folders["odd"])
    raw = stages.raw_stage(spark, landing, out, RUN_TS)
    rows = raw.count()
    assert rows == landing.count()
    docs = glob.glob(os.path.join(local(out), "raw_quality_report", "*.json"))
    assert len(docs) == 1
    text = open(docs[0], encoding="utf-8").read()
    report = json.loads(text)
    assert report["total_rows"] == rows and report["total_columns"] == 13
    assert report["timestamp"] == "2026-07-01T00:00:00.000000+00:00"
    assert list(report["null_counts"]) == report["columns"]
    counts = list(report["tipo_manifestacao_dist"].values())
    assert counts == sorted(counts, reverse=True)
    assert "\\u00" not in text  # accents are written as UTF-8, not escaped
    # A second run replaces the first.
    again = stages.raw_stage(spark, landing, out, RUN_TS)
    assert again.count() == rows


def test_missing_type_column_fails_before_writing(spark, folders):
    landing = queries.landing_rows(spark, folders["sf0.001"]).drop("tipo_manifestacao")
    out = new_work_dir(spark, "test_missing")
    with pytest.raises(stages.StageFailed) as info:
        stages.end_to_end_refresh(spark, landing, out, RUN_TS, TRANSFORM_TS)
    assert isinstance(info.value.__cause__, MissingColumnsError)
    assert "tipo_manifestacao" in str(info.value.__cause__)
    assert not os.path.exists(os.path.join(local(out), "trusted"))


def test_refresh_twice_gives_identical_tables(spark, folders):
    landing = queries.landing_rows(spark, folders["sf0.001"])
    results = []
    for _ in range(2):
        out = new_work_dir(spark, "test_refresh")
        counts = stages.end_to_end_refresh(spark, landing, out, RUN_TS, TRANSFORM_TS)
        fact = spark.read.parquet(posixpath.join(out, "refined", "fato_manifestacoes"))
        results.append((sorted(map(tuple, counts.collect())), sorted(map(repr, fact.collect()))))
    assert results[0] == results[1]
    assert dict(results[0][0])["dim_tempo"] == 1
    assert dict(results[0][0])["fato_manifestacoes"] == landing.count()  # every case is kept


def test_upsert_is_idempotent_and_replaces_by_file(spark, folders):
    rows = tables.case_submissions(spark, folders["odd"])
    versions = rows.select("landing_file", "landed_at").distinct().orderBy("landed_at").collect()
    middle = versions[len(versions) // 2]["landed_at"]
    table = posixpath.join(new_work_dir(spark, "test_upsert"), "raw")
    upsert.merge_file_versions(spark, rows.where(F.col("landed_at") <= middle), table)
    upsert.merge_file_versions(spark, rows.where(F.col("landed_at") > middle), table)
    upsert.merge_file_versions(spark, rows, table)  # everything again
    upsert.merge_file_versions(spark, rows.where(F.col("landed_at") <= middle), table)  # older versions again
    merged = sorted(map(repr, upsert.read_upserted(spark, table).collect()))
    expected = sorted(map(repr, queries.raw_upsert_by_file(spark, folders["odd"]).collect()))
    assert merged == expected


def test_catalog_sees_rewritten_star(spark, folders):
    root = new_work_dir(spark, "test_catalog")
    star = build_star(queries.trusted_rows(spark, folders["sf0.001"]))
    paths = write_star(star.tables(), posixpath.join(root, "tables"))
    catalog.register_star(spark, "caseflow_test", paths, posixpath.join(root, "db"))
    before = {r[0]: r[1] for r in catalog.cases_per_type(spark, "caseflow_test").collect()}
    one = catalog.cases_per_type(spark, "caseflow_test", "Denúncia").collect()
    assert [tuple(r) for r in one] == [("Denúncia", before["Denúncia"])]
    smaller = build_star(queries.trusted_rows(spark, folders["sf0.001"]).limit(10))
    write_star(smaller.tables(), posixpath.join(root, "tables"))
    catalog.refresh_star(spark, "caseflow_test")
    after = catalog.cases_per_type(spark, "caseflow_test").collect()
    assert sum(r[1] for r in after) <= 10 < sum(before.values())


def test_report_document_round_trip(spark, folders):
    sections = ("null_counts", "tipo_manifestacao_dist", "safety_prompt_dist")
    # Maps are read as ordered entries: collecting a map into a Python dict loses order.
    read_back = queries.report_json_sink(spark, folders["odd"])
    doc = read_back.select(
        *[c for c in read_back.columns if c not in sections], *[F.map_entries(c).alias(c) for c in sections]
    ).collect()
    assert len(doc) == 1
    doc = doc[0].asDict()
    long = queries.raw_quality_report(spark, folders["odd"]).collect()
    by_section = {}
    for r in long:
        by_section.setdefault(r["section"], []).append(r)
    assert doc["timestamp"] == by_section["timestamp"][0]["value"]
    assert doc["total_rows"] == int(by_section["total_rows"][0]["value"])
    assert doc["total_columns"] == 13
    assert doc["columns"] == [r["item"] for r in sorted(by_section["columns"], key=lambda r: r["rank"])]
    for section in sections:
        ordered = [(r["item"], int(r["value"])) for r in sorted(by_section[section], key=lambda r: r["rank"])]
        assert [(e["key"], e["value"]) for e in doc[section]] == ordered


def test_repeated_merges_follow_the_table(spark, folders):
    rows = tables.case_submissions(spark, folders["odd"])
    versions = rows.select("landing_file", "landed_at").distinct().orderBy("landed_at").collect()
    middle = versions[len(versions) // 2]["landed_at"]
    early, late = rows.where(F.col("landed_at") <= middle), rows.where(F.col("landed_at") > middle)
    table = posixpath.join(new_work_dir(spark, "test_upsert_repeat"), "raw")
    for batch in (early, late, early, late, early):
        upsert.merge_file_versions(spark, batch, table)
    merged = sorted(map(repr, upsert.read_upserted(spark, table).collect()))
    expected = sorted(map(repr, queries.raw_upsert_by_file(spark, folders["odd"]).collect()))
    assert merged == expected


def test_refresh_into_the_same_folder_sees_new_members(spark, folders):
    out = new_work_dir(spark, "test_refresh_same_folder")
    full = queries.landing_rows(spark, folders["sf0.001"])
    first = dict(map(tuple, stages.end_to_end_refresh(spark, full.limit(20), out, RUN_TS, TRANSFORM_TS).collect()))
    second = dict(map(tuple, stages.end_to_end_refresh(spark, full, out, RUN_TS, TRANSFORM_TS).collect()))
    assert second["fato_manifestacoes"] == full.count() > first["fato_manifestacoes"]
    fact = spark.read.parquet(posixpath.join(out, "refined", "fato_manifestacoes"))
    orgao = spark.read.parquet(posixpath.join(out, "refined", "dim_orgao"))
    trusted = spark.read.parquet(posixpath.join(out, "trusted"))
    named = trusted.where(F.col("nome_orgao").isNotNull()).count()
    # Every named case resolves to a member of this run's dimension, not the first run's.
    assert fact.join(orgao, "sk_orgao").count() == named
    assert orgao.count() == trusted.select("nome_orgao").distinct().count()


def test_step_operators_agree_with_the_layer_projections(spark, folders):
    from caseflow.functions.time import instant_text
    from caseflow.operators import layers
    from caseflow.schema import RAW_COLUMNS

    landing = queries.landing_rows(spark, folders["odd"])
    stepwise = layers.add_clean_tags(
        layers.add_lineage(layers.null_tokens_to_null(landing), instant_text("landed_at"))
    ).select(*RAW_COLUMNS)
    assert sorted(map(repr, stepwise.collect())) == sorted(map(repr, queries.upserted_raw_rows(spark, folders["odd"]).drop("landing_file").collect()))
    cleaned = layers.clean_text(stepwise).drop("prompt_safety_issues", "response_safety_issues")
    trusted = queries.trusted_rows(spark, folders["odd"]).drop("_transformed_at")
    assert sorted(map(repr, cleaned.collect())) == sorted(map(repr, trusted.collect()))


def test_refined_stage_numbering_paths_agree(spark, folders):
    trusted = queries.trusted_rows(spark, folders["odd"])
    tables_by_method = {}
    for method in ("window", "ranges"):
        out = new_work_dir(spark, f"test_refined_{method}")
        stages.refined_stage(spark, trusted, out, method=method)
        root = posixpath.join(out, "refined")
        tables_by_method[method] = {
            name: sorted(map(repr, spark.read.parquet(posixpath.join(root, name)).collect()))
            for name in ("dim_tipo", "dim_orgao", "dim_safety", "dim_tempo", "fato_manifestacoes")
        }
    assert tables_by_method["window"] == tables_by_method["ranges"]
