"""Approximate summaries against exact brute force, and the model laws."""

import math
import posixpath

import numpy as np
from pyspark.sql import functions as F

from caseflow.operators import approx, learn
from caseflow.operators.learn import SHARE_COLUMNS
from caseflow.plans import queries
from caseflow.session import new_work_dir


def test_distinct_estimates_within_five_percent(spark, folders):
    t = queries.trusted_rows(spark, folders["sf0.01"])
    est = {r[0]: r[1] for r in approx.approx_distinct_agencies(t).collect()}
    exact = {r[0]: r[1] for r in t.where(F.col("tipo_manifestacao").isNotNull()).groupBy("tipo_manifestacao").agg(F.count_distinct("nome_orgao")).collect()}
    exact[None] = t.select(F.count_distinct("nome_orgao")).first()[0]
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_heavy_hitters(spark, folders):
    t = queries.trusted_rows(spark, folders["sf0.01"])
    named = t.where(F.col("nome_orgao").isNotNull())
    n = named.count()
    exact = {r[0]: r[1] for r in named.groupBy("nome_orgao").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_top_agencies(t).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.005 * n and abs(c - exact[a]) <= 0.005 * n for a, c in got.items())


def test_length_quantiles_are_actual_values_near_their_rank(spark, folders):
    t = queries.trusted_rows(spark, folders["sf0.01"])
    rows = t.where(F.col("prompt").isNotNull() & F.col("tipo_manifestacao").isNotNull())
    lengths = {}
    for r in rows.select("tipo_manifestacao", F.length("prompt").alias("n")).collect():
        lengths.setdefault(r[0], []).append(r[1])
    for r in approx.approx_text_length_quantiles(t).collect():
        values = sorted(lengths[r["tipo_manifestacao"]])
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = values.index(v) + 1
            hi = len(values) - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_clusters_are_a_kmeans_fixed_point(spark, folders):
    d = queries.denormalized_rows(spark, folders["sf0.01"])
    rows = learn.agency_profile_clusters(d).collect()
    assert rows
    points = {r["nome_orgao"]: np.array([r[c] for c in SHARE_COLUMNS]) for r in rows}
    clusters = {}
    for r in rows:
        clusters.setdefault(r["cluster"], []).append(r["nome_orgao"])
    assert sorted(clusters) == list(range(1, len(clusters) + 1)) and len(clusters) <= 4
    centres = {c: np.mean([points[a] for a in members], axis=0) for c, members in clusters.items()}
    for c, members in clusters.items():
        for a in members:
            own = np.linalg.norm(points[a] - centres[c])
            assert all(own <= np.linalg.norm(points[a] - other) + 1e-9 for other in centres.values())


def test_classifier_beats_the_majority_class(spark, folders):
    model_path = posixpath.join(new_work_dir(spark, "test_model"), "model")
    rows = learn.case_type_classifier(queries.trusted_rows(spark, folders["sf0.01"]), model_path).collect()
    support = sum(r["support"] for r in rows)
    correct = sum(r["correct"] for r in rows)
    assert len(rows) == 5 and sum(r["predicted"] for r in rows) == support
    if support >= 200:
        accuracy = correct / support
        assert accuracy >= 0.6
        assert accuracy >= max(r["support"] for r in rows) / support + 0.15
    assert not math.isnan(correct)
