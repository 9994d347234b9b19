"""Reply templates, row history and distinct-agency summaries against plain versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from caseflow.operators import history, replies, summaries
from caseflow.plans import queries
from caseflow.sources import tables

JOINERS = {" ", "-", "'", " de ", " da ", " do ", " das ", " dos ", " e "}


def clean(text):
    return " ".join(regex.split(r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+", text)).strip(" ")


def template(reply):
    """Names and numbers replaced word by word, without the patterns of the library."""
    parts = regex.findall(r"[\p{L}\p{M}]+|[^\p{L}\p{M}]+", clean(reply))
    found, i = [], 0
    while i < len(parts):
        if regex.match(r"\p{Lu}", parts[i]):
            end = i + 1
            while end < len(parts):
                step = next((n for n in (1, 3) if end + n < len(parts) and "".join(parts[end : end + n]) in JOINERS and regex.match(r"\p{Lu}", parts[end + n])), 0)
                if not step:
                    break
                end += step + 1
            found.append("@")
            i = end
        else:
            found.append(parts[i])
            i += 1
    return regex.sub(r"[0-9.,/:-]+", lambda m: regex.sub(r"[0-9].*[0-9]|[0-9]", "#", m[0]), "".join(found))


CASES = {
    "Olá, Ana de Souza-Lima!": "@, @!",
    "ana D'Ávila e José  dos\nReis em 01/02/2026, às 10:30.": "ana @ em #, às #.",
    "A de B de c, E e F - G": "@ de c, @ - @",
    "R$ 1.433,11; ...5- @ #": "@$ #; ...#- @ #",
    "A\u0301gua e\u0301 boa xA": "@ e\u0301 boa xA",
    "Ana da  e Rui": "@ da e @",
    "AB " * 9000 + "fim": "@ fim",
}


def test_templates_of_made_up_replies(spark):
    found = spark.createDataFrame([(c,) for c in CASES], "r string").select("r", replies.reply_template("r")).collect()
    assert dict(map(tuple, found)) == CASES == {c: template(c) for c in CASES}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_template_groups_equal_a_plain_grouping(spark, folders, scale):
    groups = defaultdict(list)
    for r in tables.read_table(spark, folders[scale], "agency_replies").where("completion IS NOT NULL").collect():
        groups[template(r["completion"])].append((r["completion"], r["nome_orgao"] and clean(r["nome_orgao"])))
    expected = {
        t: (len(rows), len({c for c, _ in rows}), len({a for _, a in rows if a is not None})) for t, rows in groups.items() if len(rows) > 1 and regex.search(r"\p{L}", t)
    }
    found = queries.reply_template_groups(spark, folders[scale]).collect()
    assert {r["template"]: (r["replies"], r["distinct_replies"], r["agencies"]) for r in found} == expected and len(found) == len(expected) > 3
    assert all(template(r["example"]) == r["template"] for r in found)


def test_rows_valid_at_an_instant_are_those_of_the_latest_versions(spark):
    day = lambda n: dt.datetime(2026, 2, n)
    versions = {1: "aab", 2: "ab", 4: "aac", 6: "b"}  # made-up rewrites of one file
    rows = [("f.csv", day(d), s) for d, text in versions.items() for s in text] + [("g.csv", day(3), "NA"), ("g.csv", day(3), None), ("x.txt", day(1), "t")]
    columns = [F.lit(None).cast("string").alias(c) for c in history.LANDING_COLUMNS if c != "assunto"]
    landing = spark.createDataFrame(rows, "landing_file string, landed_at timestamp, assunto string").select("*", *columns)
    lived = history.case_row_history(landing).cache()
    assert Counter((r["assunto"], r["copy"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in lived.where("landing_file = 'f.csv'").collect()) == Counter(
        [("a", 1, 1, 6), ("a", 2, 1, 2), ("a", 2, 4, 6), ("b", 1, 1, 4), ("b", 1, 6, None), ("c", 1, 4, 6)]
    )
    for n in range(1, 8):
        latest = max((d for d in versions if d <= n), default=None)
        found = Counter(r["assunto"] for r in history.rows_valid_at(lived, day(n)).collect())
        assert found == Counter(versions[latest]) + Counter({None: 2} if n >= 3 else {})


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_agencies_of_every_range_are_close(spark, folders, scale):
    trusted = queries.trusted_rows(spark, folders[scale]).select(F.substring("_ingested_at", 1, 7), "tipo_manifestacao", "nome_orgao").distinct().collect()
    months = sorted({m for m, *_ in trusted})
    found = {(str(r[0])[:7], str(r[1])[:7], r[2]): r[3] for r in queries.distinct_agencies_any_period(spark, folders[scale]).collect()}
    exact = defaultdict(set)
    for i, start in enumerate(months):
        for end in months[i:]:
            for month, kind, agency in trusted:
                if start <= month <= end:
                    for key in {(start, end, kind), (start, end, None)}:
                        exact[key] |= {agency} - {None}
    assert {k for k in found if k[0] in months and k[1] in months} == set(exact)
    assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_summaries_answer_single_days(spark):
    cases = [("2026-01-05", "Elogio", "A"), ("2026-01-05", None, "B"), ("2026-01-07", "Elogio", "A"), ("2026-01-07", "Elogio", None)]
    trusted = spark.createDataFrame([(f"{d}T10:00:00.000000+00:00", t, a) for d, t, a in cases], "_ingested_at string, tipo_manifestacao string, nome_orgao string")
    period = [(dt.date(2026, 1, a), dt.date(2026, 1, b)) for a, b in ((5, 5), (6, 6), (5, 9))]
    found = summaries.distinct_agencies(summaries.daily_agency_sketches(trusted), spark.createDataFrame(period, "from_day date, to_day date")).collect()
    assert {(r[0].day, r[1].day, r[2], r[3]) for r in found} == {(5, 5, "Elogio", 1.0), (5, 5, None, 2.0), (5, 9, "Elogio", 1.0), (5, 9, None, 2.0)}
