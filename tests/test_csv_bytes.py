"""Parsing landing CSV files held as bytes; the contents are made up for the tests."""

import datetime as dt

import pytest

from caseflow.sources import csv_bytes

LANDED = dt.datetime(2026, 3, 1, 12, 0, 0)
HEADER = "enhanced_prompt,enhanced_completion,assunto,completion,nome_orgao,prompt,tipo_manifestacao,prompt_safety_issues,response_safety_issues"

FILES = {
    # BOM, CRLF, a quoted comma, line break and doubled quote, a blank line, a short record.
    "a.csv": ("﻿" + HEADER + "\r\n"
              'p1,c1,"Assunto, com vírgula",r1,Órgão A,"linha 1\r\nlinha 2 ""citada""",Denúncia,[],NA\r\n'
              "\r\n"
              "p2,c2,s2,r2,Órgão B,x\\,Elogio\r\n").encode("utf-8"),
    # Reordered header, one column missing, an extra column; empty field and null tokens.
    "b.csv": ("tipo_manifestacao,canal,nome_orgao,assunto,prompt_safety_issues,response_safety_issues\n"
              "Sugestão,web,,N/A,['pii'],none\n").encode("utf-8"),
    # A record longer than the header: the whole file is rejected.
    "c.csv": (HEADER + "\n" + "1,2,3,4,5,6,7,8,9\n" + "1,2,3,4,5,6,7,8,9,10\n").encode("utf-8"),
    # Header only.
    "d.csv": (HEADER + "\n").encode("utf-8"),
}


def blobs(spark):
    return spark.createDataFrame(
        [(k, LANDED, bytearray(v)) for k, v in FILES.items()], "object_key string, landed_at timestamp, content binary"
    )


def test_split_records_follows_csv_quoting():
    header, data = csv_bytes.split_records(FILES["a.csv"])
    assert header[0] == "enhanced_prompt"
    assert len(data) == 2
    assert data[0][2] == "Assunto, com vírgula"
    assert data[0][5] == 'linha 1\r\nlinha 2 "citada"'
    assert data[1] == ["p2", "c2", "s2", "r2", "Órgão B", "x\\", "Elogio"]


def test_landing_rows_bind_by_header_and_reject_long_records(spark):
    rows = csv_bytes.landing_rows_from_records(csv_bytes.csv_records(blobs(spark)))
    got = {(r["landing_file"], r["prompt"]): r.asDict() for r in rows.collect()}
    assert {k[0] for k in got} == {"a.csv", "b.csv"}
    first = got[("a.csv", 'linha 1\r\nlinha 2 "citada"')]
    assert first["assunto"] == "Assunto, com vírgula"
    assert first["response_safety_issues"] is None
    short = got[("a.csv", "x\\")]
    assert short["tipo_manifestacao"] == "Elogio" and short["prompt_safety_issues"] is None
    reordered = got[("b.csv", None)]
    assert reordered["tipo_manifestacao"] == "Sugestão"
    assert reordered["nome_orgao"] is None and reordered["assunto"] is None
    assert reordered["prompt_safety_issues"] == "['pii']" and reordered["response_safety_issues"] == "none"
    assert reordered["enhanced_prompt"] is None


def test_schema_check(spark):
    checks = {r["object_key"]: r for r in csv_bytes.schema_check(csv_bytes.csv_files(blobs(spark))).collect()}
    assert checks["a.csv"]["status"] == "ok" and checks["a.csv"]["extra_columns"] == []
    assert checks["b.csv"]["extra_columns"] == ["canal"]
    assert checks["b.csv"]["missing_required"] == []
    assert checks["b.csv"]["status"] == "ok"
    assert checks["c.csv"]["long_records"] == 1 and checks["c.csv"]["status"] == "rejected"
    assert checks["d.csv"]["status"] == "ok" and checks["d.csv"]["long_records"] == 0
    rejected = {r["object_key"] for r in csv_bytes.rejected_files(csv_bytes.csv_files(blobs(spark))).collect()}
    assert rejected == {"c.csv"}


def test_missing_required_columns_are_named_in_order(spark):
    df = spark.createDataFrame(
        [("e.csv", LANDED, bytearray(b"prompt,nome_orgao\nx,y\n"))], "object_key string, landed_at timestamp, content binary"
    )
    row = csv_bytes.schema_check(csv_bytes.csv_files(df)).first()
    assert row["missing_required"] == ["tipo_manifestacao", "assunto", "prompt_safety_issues", "response_safety_issues"]
    assert row["status"] == "rejected"


def pandas_rows(key, content):
    """Brute force: pandas' CSV reader with its default null tokens, or None when it
    rejects the file."""
    import io

    import pandas as pd

    from caseflow.schema import LANDING_COLUMNS

    try:
        frame = pd.read_csv(io.BytesIO(content), dtype=str, encoding="utf-8-sig")
    except pd.errors.ParserError:
        return None
    rows = []
    for record in frame.to_dict("records"):
        rows.append(tuple([key] + [None if pd.isna(record.get(c)) else record.get(c) for c in LANDING_COLUMNS]))
    return rows


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_landing_blobs_parse_like_pandas(spark, folders, scale):
    from caseflow.sources import tables

    blobs_df = tables.landing_blobs(spark, folders[scale])
    expected = []
    for r in blobs_df.collect():
        parsed = pandas_rows(r["object_key"], bytes(r["content"]))
        if parsed is not None:
            expected.extend(parsed)
    got = csv_bytes.landing_rows_from_records(csv_bytes.csv_records(blobs_df)).collect()
    def norm(row):
        return tuple(v.replace("\r\n", "\n") if isinstance(v, str) else v for v in row)
    assert sorted(map(norm, map(tuple, got)), key=repr) == sorted(map(norm, expected), key=repr)


def test_very_long_letters_are_read(spark):
    content = f"prompt,nome_orgao\n{'x' * 200_000},A\n".encode()
    df = spark.createDataFrame([("f.csv", LANDED, bytearray(content))], "object_key string, landed_at timestamp, content binary")
    row = csv_bytes.landing_rows_from_records(csv_bytes.csv_records(df)).first()
    assert len(row["prompt"]) == 200_000 and row["nome_orgao"] == "A"
