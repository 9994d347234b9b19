"""Dense keys, the star rules and their edge cases, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.operators import dashboard
from caseflow.operators.keys import number_members
from caseflow.operators.star import build_star, denormalize, star_integrity, star_row_counts
from caseflow.schema import TRUSTED_COLUMNS

TS = "2026-05-07T04:31:31.426379+00:00"


def trusted(spark, rows):
    """Trusted rows from (type, agency, subject, prompt tag, response tag, load text)."""
    full = [
        ("letter", "reply", subj, "c", agency, "p", tipo, ingested, "f.csv", pt, rt, TS)
        for tipo, agency, subj, pt, rt, ingested in rows
    ]
    schema = ", ".join(f"{c} string" for c in TRUSTED_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_keys_follow_binary_order_with_null_first(spark):
    members = spark.createDataFrame([("Órgão",), ("Zeta",), ("alfa",), (None,), ("Agência",)], "m string")
    for method in ("window", "ranges"):
        got = {r["m"]: r["k"] for r in number_members(members, ["m"], "k", method=method, partitions=3).collect()}
        assert got == {"Órgão": 5, "Zeta": 3, "alfa": 4, None: 1, "Agência": 2}


def test_distributed_numbering_matches_one_task(spark):
    members = spark.range(0, 5000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.format_string("m%05d-%s", F.col("id") * 7919 % 5000, F.col("id"))).alias("m")
    ).distinct()
    one = {tuple(r) for r in number_members(members, ["m"], "k", method="window").collect()}
    many = {tuple(r) for r in number_members(members, ["m"], "k", method="ranges", partitions=7).collect()}
    assert one == many
    assert sorted(k for _, k in one) == list(range(1, len(one) + 1))


def test_null_names_keep_null_keys_and_rows_are_conserved(spark):
    rows = [
        ("Denúncia", "Órgão A", "s1", "pii", "none", TS),
        ("Denúncia", "Órgão A", "s1", "pii", "none", TS),  # two identical cases
        (None, "Órgão B", "s2", "none", "none", TS),
        ("Elogio", None, "", "none", "toxic", "2026-05-07T04:31:31+00:00"),
        ("Elogio", "Órgão B", None, "none", "toxic", "not a time"),
    ]
    star = build_star(trusted(spark, rows))
    fact = star.fato_manifestacoes.collect()
    assert len(fact) == 5
    assert sum(r["sk_tipo"] is None for r in fact) == 1
    assert sum(r["sk_orgao"] is None for r in fact) == 1
    assert sum(r["sk_tempo"] is None for r in fact) == 1
    assert all(r["sk_safety"] is not None and r["quantidade"] == 1 for r in fact)
    times = star.dim_tempo.orderBy("sk_tempo").collect()
    assert [r["sk_tempo"] for r in times] == [1, 2, 3]
    assert times[0]["ingested_at"] is None
    assert times[1]["ingested_at"] == dt.datetime(2026, 5, 7, 4, 31, 31)
    assert (times[2]["ano"], times[2]["mes"], times[2]["dia"], times[2]["dia_semana"]) == (2026, 5, 7, 5)
    integrity = {r["table_name"]: r for r in star_integrity(star).collect()}
    assert integrity["dim_tipo"]["unreferenced_members"] == 1
    assert integrity["dim_tipo"]["null_fact_keys"] == 1
    null_safe = build_star(trusted(spark, rows), null_safe=True).fato_manifestacoes.collect()
    assert {r["sk_tipo"] for r in null_safe if r["assunto"] == "s2"} == {1}
    d = denormalize(star.fato_manifestacoes, star.dim_tipo, star.dim_orgao)
    restored = sorted((r[0] or "", r[1] or "", r[2] or "") for r in d.select("tipo_manifestacao", "nome_orgao", "assunto").collect())
    original = sorted((t or "", a or "", s or "") for t, a, s, *_ in rows)
    assert restored == original


def test_empty_input_gives_empty_tables_and_zero_kpis(spark):
    star = build_star(trusted(spark, []))
    counts = {r[0]: r[1] for r in star_row_counts(star.tables()).collect()}
    assert counts == {"dim_tipo": 0, "dim_orgao": 0, "dim_safety": 0, "dim_tempo": 0, "fato_manifestacoes": 0}
    kpis = dashboard.headline_kpis(denormalize(star.fato_manifestacoes, star.dim_tipo, star.dim_orgao)).first()
    assert tuple(kpis) == (0, 0, 0)
