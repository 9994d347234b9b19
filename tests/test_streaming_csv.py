"""The CSV landing stream over made-up landing files."""

import os
import posixpath

from caseflow.session import new_work_dir
from caseflow.streaming import ingest

HEADER = "enhanced_prompt,enhanced_completion,assunto,completion,nome_orgao,prompt,tipo_manifestacao,prompt_safety_issues,response_safety_issues\n"


def write(root, key, body):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(HEADER + body)


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def run(spark, landing, out, checkpoint):
    rows = ingest.ingested_rows(ingest.landing_csv_stream(spark, landing))
    ingest.run_to_end(ingest.start_raw_sink(rows, out, checkpoint))
    return ingest.read_raw_sink(spark, out)


def test_csv_stream_ingests_each_new_csv_once(spark):
    root = new_work_dir(spark, "test_csv_stream")
    landing, out, cp = (posixpath.join(root, p) for p in ("landing", "raw", "_cp"))
    write(local(landing), "2026/01/05/a+b c%.csv", 'p,c,"s, 1",r,Órgão,"x\ny",Denúncia,"[""pii""]",\n')
    write(local(landing), "report.json.csv.tmp", "ignored\n")
    with open(os.path.join(local(landing), "report.json"), "w") as fh:
        fh.write("{}")
    first = run(spark, landing, out, cp).collect()
    assert len(first) == 1
    row = first[0]
    assert row["_source_file"] == "a+b c%.csv"
    assert row["prompt"] == "x\ny" and row["assunto"] == "s, 1"
    assert row["prompt_safety_issues_clean"] == "pii" and row["response_safety_issues_clean"] == "none"
    assert row["_ingested_at"].endswith("+00:00")
    assert run(spark, landing, out, cp).count() == 1  # nothing new
    write(local(landing), "sub/b.csv", "p,c,s,r,Órgão,x,Elogio,[],[]\np,c,s,r,Órgão,x,Elogio,[],[]\n")
    assert run(spark, landing, out, cp).count() == 3  # the new file's two rows are appended
    write(local(landing), "2026/01/05/a+b c%.csv", "p,c,s,r,Órgão,x,Elogio,[],[]\n" * 5)
    assert run(spark, landing, out, cp).count() == 3  # a rewrite in place adds nothing


def test_bytes_stream_binds_each_file_by_its_header(spark):
    root = new_work_dir(spark, "test_bytes_stream")
    landing, out, cp = (posixpath.join(root, p) for p in ("landing", "raw", "_cp"))
    base = local(landing)
    os.makedirs(os.path.join(base, "2026/02/01"), exist_ok=True)
    # Made-up landing files: a reordered header with a byte-order mark, and a file with a
    # record longer than its header, which is left out whole.
    with open(os.path.join(base, "2026/02/01/reordenado.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("tipo_manifestacao,canal,nome_orgao,prompt\r\nElogio,web,Órgão C,\"a\r\nb\"\r\n")
    with open(os.path.join(base, "longo.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("tipo_manifestacao,nome_orgao\nDenúncia,X\nDenúncia,X,extra\n")

    def run():
        rows = ingest.ingested_rows(ingest.landing_bytes_stream(spark, landing))
        ingest.run_to_end(ingest.start_raw_sink(rows, out, cp))
        return ingest.read_raw_sink(spark, out).collect()

    rows = run()
    assert len(rows) == 1
    row = rows[0]
    assert (row["tipo_manifestacao"], row["nome_orgao"], row["prompt"]) == ("Elogio", "Órgão C", "a\r\nb")
    assert row["_source_file"] == "reordenado.csv" and row["assunto"] is None
    assert row["prompt_safety_issues_clean"] == "none"
    with open(os.path.join(base, "2026/02/01/reordenado.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("tipo_manifestacao\nSugestão\nSugestão\n")
    assert len(run()) == 1  # a rewrite in place adds nothing


def test_csv_stream_refuses_a_reordered_header(spark):
    import pytest

    root = new_work_dir(spark, "test_csv_stream_header")
    landing, out, cp = (posixpath.join(root, p) for p in ("landing", "raw", "_cp"))
    # A made-up file whose header swaps two columns.
    swapped = HEADER.replace("assunto,completion", "completion,assunto")
    path = os.path.join(local(landing), "trocado.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(swapped + "p,c,r,s,Órgão,x,Elogio,[],[]\n")
    with pytest.raises(Exception) as info:
        run(spark, landing, out, cp)
    assert "header" in str(info.value).lower()
