"""Batch reading of landing CSV files; the files are made up for the tests."""

import os

import pytest

from caseflow.session import new_work_dir
from caseflow.sources.landing_csv import read_landing_csv

HEADER = "tipo_manifestacao,nome_orgao,assunto,prompt,prompt_safety_issues,response_safety_issues\r\n"


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_reads_quoted_multiline_fields_and_null_tokens(spark):
    folder = local(new_work_dir(spark, "test_csv_batch"))
    path = write(
        folder,
        "a+b c%.csv",
        HEADER
        + ' Denúncia ,"Órgão, A","linha 1\r\nlinha 2 ""citada""",fim\\,NA,\r\n'
        + "\r\n"
        + "Elogio,B\r\n",
    )
    rows = sorted(read_landing_csv(spark, path).collect(), key=lambda r: r["tipo_manifestacao"])
    assert len(rows) == 2
    first, second = rows
    assert first["landing_file"] == "a+b c%.csv"
    assert first["tipo_manifestacao"] == " Denúncia "
    assert first["nome_orgao"] == "Órgão, A"
    assert first["assunto"] in ('linha 1\r\nlinha 2 "citada"', 'linha 1\nlinha 2 "citada"')
    assert first["prompt"] == "fim\\"
    assert first["prompt_safety_issues"] is None and first["response_safety_issues"] is None
    assert second["nome_orgao"] == "B" and second["assunto"] is None


def test_a_record_longer_than_the_header_is_rejected(spark):
    folder = local(new_work_dir(spark, "test_csv_wide"))
    path = write(folder, "wide.csv", HEADER + "a,b,c,d,e,f\r\na,b,c,d,e,f,g\r\n")
    with pytest.raises(Exception, match="wide.csv: a record has more fields than the header"):
        read_landing_csv(spark, path).collect()


def test_files_with_different_headers_are_read_together(spark):
    folder = local(new_work_dir(spark, "test_csv_headers"))
    write(folder, "a.csv", "tipo_manifestacao,nome_orgao\nElogio,A\n")
    write(folder, "b.csv", "canal,nome_orgao,tipo_manifestacao\nweb,B,Denúncia\n")
    write(folder, "c.csv", "nome_orgao\nC\n")
    rows = read_landing_csv(spark, folder).select("landing_file", "tipo_manifestacao", "nome_orgao", "prompt").collect()
    assert sorted(map(tuple, rows)) == [("a.csv", "Elogio", "A", None), ("b.csv", "Denúncia", "B", None), ("c.csv", None, "C", None)]


def test_refresh_from_csv(spark):
    from caseflow.plans import stages

    folder = local(new_work_dir(spark, "test_csv_refresh"))
    path = write(
        folder,
        "cartas.csv",
        HEADER + "denúncia ,Órgão A,s1,p,[],[]\r\nElogio,Órgão A,s2,p,['pii'],[]\r\n,Órgão B,s3,p,NA,[]\r\n",
    )
    out = new_work_dir(spark, "test_csv_refresh_out")
    counts = dict(
        map(tuple, stages.refresh_from_csv(spark, path, out, "2026-07-01T00:00:00+00:00", "2026-07-01T00:10:00+00:00").collect())
    )
    assert counts == {"dim_tipo": 3, "dim_orgao": 2, "dim_safety": 2, "dim_tempo": 1, "fato_manifestacoes": 3}
