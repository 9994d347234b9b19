"""Rebuild the one saved profile of a real trusted table from synthetic rows.

The rows are made up for the test: they carry only the saved counts (8,203 cases, five
case types, the ten largest agencies) and spread the remaining cases over invented
agencies with fewer cases than the tenth.
"""

from pyspark.sql import functions as F

from caseflow.operators import dashboard, profile

TYPE_COUNTS = {"Sugestão": 2256, "Denúncia": 1796, "Solicitação": 1762, "Reclamação": 1428, "Elogio": 961}
TOP_AGENCY_COUNTS = [915, 665, 426, 333, 206, 204, 188, 166, 164, 140]
TOTAL = 8203


def golden_rows(spark):
    agencies = [f"Órgão Principal {i:02d}" for i in range(10)]
    counts = list(TOP_AGENCY_COUNTS)
    rest = TOTAL - sum(counts)
    i = 0
    while rest > 0:
        n = min(139 - i % 100, rest)
        agencies.append(f"Órgão Inventado {i:03d}")
        counts.append(n)
        rest -= n
        i += 1
    agency_of_row = [a for a, n in zip(agencies, counts) for _ in range(n)]
    type_of_row = [t for t, n in TYPE_COUNTS.items() for _ in range(n)]
    # Interleave so that agencies receive mixed types.
    rows = [(type_of_row[(k * 7919) % TOTAL], agency_of_row[k], "assunto") for k in range(TOTAL)]
    return spark.createDataFrame(rows, "tipo_manifestacao string, nome_orgao string, assunto string").withColumn(
        "quantidade", F.lit(1)
    )


def test_saved_profile_is_reproduced(spark):
    d = golden_rows(spark)
    counts = {r["tipo"]: (r["quantidade"], r["rank"]) for r in dashboard.count_by_type(d).collect()}
    assert {t: c for t, (c, _) in counts.items()} == TYPE_COUNTS
    assert [t for t, _ in sorted(counts.items(), key=lambda kv: kv[1][1])] == list(TYPE_COUNTS)
    shares = {r["tipo"]: round(r["percent"], 2) for r in dashboard.share_by_type(d).collect()}
    assert shares == {"Sugestão": 27.50, "Denúncia": 21.89, "Solicitação": 21.48, "Reclamação": 17.41, "Elogio": 11.72}
    top = dashboard.top_agencies(d).orderBy("rank").collect()
    assert [r["quantidade"] for r in top] == TOP_AGENCY_COUNTS
    kpis = dashboard.headline_kpis(d).first()
    assert kpis["total_cases"] == TOTAL and kpis["types"] == 5
    assert dashboard.total_cases_label(d).first()["label"] == "8.203"
    report = {(r["section"], r["item"]): r["value"] for r in profile.trusted_quality_report(d, "2026-05-07T04:31:31.426379+00:00").collect()}
    assert report[("total_rows", "")] == "8203"
    assert report[("timestamp", "")] == "2026-05-07T04:31:31.426379+00:00"
    assert {k[1]: int(v) for k, v in report.items() if k[0] == "tipo_manifestacao_dist"} == TYPE_COUNTS
    assert sorted((int(v) for k, v in report.items() if k[0] == "nome_orgao_top10"), reverse=True) == TOP_AGENCY_COUNTS
    assert all(v == "0" for k, v in report.items() if k[0] == "null_counts")
