"""Landing audits: duplicate detection against a plain grouping, on real and made-up rows."""

from collections import Counter

from caseflow.operators import landing_audit
from caseflow.plans import queries
from caseflow.schema import LANDING_COLUMNS


def test_duplicates_match_a_plain_grouping(spark, folders):
    rows = queries.upserted_raw_rows(spark, folders["odd"])
    found = {tuple(r)[:-2]: tuple(r)[-2:] for r in landing_audit.duplicate_submissions(rows).collect()}
    landed = [tuple(r) for r in rows.select(*LANDING_COLUMNS, "landing_file").collect()]
    copies, files = Counter(r[:-1] for r in landed), {}
    for *content, file in landed:
        files.setdefault(tuple(content), set()).add(file)
    assert found == {c: (n, len(files[c])) for c, n in copies.items() if n > 1} and found


def test_duplicates_treat_null_as_equal(spark):
    # Made-up landing rows: two copies with nulls, one near copy, one row alone.
    base = ["p", None, "s", "c", "o", None, "Elogio", "[]", None]
    near = list(base)
    near[2] = "s "
    data = [("a.csv", *base), ("b.csv", *base), ("a.csv", *near), ("c.csv", *(["x"] * 9))]
    schema = "landing_file string, " + ", ".join(f"{c} string" for c in LANDING_COLUMNS)
    got = landing_audit.duplicate_submissions(spark.createDataFrame(data, schema)).collect()
    assert [(r["copies"], r["files"], r["assunto"]) for r in got] == [(2, 2, "s")]
