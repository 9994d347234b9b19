"""The refresh from a landing area; its files are made up for the tests."""

import glob
import os
from collections import Counter

from caseflow.plans import landing_area
from caseflow.session import new_work_dir

HEADER = "tipo_manifestacao,nome_orgao,assunto,prompt_safety_issues,response_safety_issues\n"
RUN, TRANSFORM = "2026-07-01T00:00:00+00:00", "2026-07-01T00:10:00+00:00"


def land(root, key, day, text, name="part.csv"):
    folder = os.path.join(root, f"landing_file={key.replace('/', '%2F').replace(':', '%3A')}", f"landed_at=2026-03-{day:02} 10%3A00%3A00")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_versions_headers_and_rejections(spark):
    root = new_work_dir(spark, "area").removeprefix("file:")
    out = new_work_dir(spark, "area_out").removeprefix("file:")
    land(root, "in/a b+ç [1].csv", 1, "\ufeff" + HEADER + 'elogio,X,"old, ""quoted""\nline",[],[]\n')
    land(root, "in/a b+ç [1].csv", 2, HEADER + "elogio,X,s,[],[],\n")  # one empty field too many: the first version stays
    land(root, "b.csv", 1, HEADER + "Elogio,Y,before,[],[]\n")
    land(root, "b.csv", 3, "canal,assunto,response_safety_issues,prompt_safety_issues,nome_orgao,tipo_manifestacao\r\nweb,after,[],['pii'],Y,ELOGIO\r\n\r\nweb,short\r\n")
    land(root, "b.csv", 3, HEADER + "Elogio,Z,same version,[],[]\n", "other.txt")
    land(root, "emptied.csv", 1, HEADER + "Elogio,E,gone,[],[]\n")
    land(root, "emptied.csv", 2, HEADER)
    land(root, "lacks.csv", 1, "tipo_manifestacao,assunto\nElogio,s\n")
    land(root, "upper.CSV", 1, HEADER + "Elogio,U,not a landing key,[],[]\n")
    found = landing_area.refresh_landing_area(spark, root, out, RUN, TRANSFORM).select("assunto", "tipo_manifestacao", "nome_orgao").collect()
    assert Counter(map(tuple, found)) == Counter(
        [('old, "quoted" line', "Elogio", "X"), ("after", "Elogio", "Y"), ("short", None, None), ("same version", "Elogio", "Z")]
    )
    rejected = {(r["landing_file"], r["landed_at"].day): r["reason"] for r in spark.read.parquet(f"{out}/rejected_files").collect()}
    assert rejected == {
        ("in/a b+ç [1].csv", 2): "1 record(s) longer than the header",
        ("lacks.csv", 1): "missing column(s): nome_orgao, prompt_safety_issues, response_safety_issues",
    }
    assert all(len(glob.glob(f"{out}/{report}/*.json")) == 1 for report in ("raw_quality_report", "trusted_quality_report"))
