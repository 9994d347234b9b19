"""Public counts, held-back days and reply precedents on made-up rows, against plain versions."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseflow.operators import precedents
from caseflow.plans import checked_star, queries, release
from caseflow.schema import FACT, LANDING_COLUMNS
from caseflow.session import new_work_dir
from caseflow.sources import tables
from caseflow.sources.layers import read_layer


def landing(spark, rows):
    """Landing rows of (file, day of March, type, agency); the other columns are null."""
    rows = [(file, dt.datetime(2026, 3, day, 9), kind, agency) for file, day, kind, agency in rows]
    found = spark.createDataFrame(rows, "landing_file string, landed_at timestamp, tipo_manifestacao string, nome_orgao string")
    return found.select("*", *[F.lit(None).cast("string").alias(c) for c in LANDING_COLUMNS if c not in found.columns])


def test_a_bad_day_is_held_back_and_changes_nothing(spark):
    good = lambda file, day, n: [(file, day, "Elogio", "A")] * n
    rows = good("a.csv", 1, 19) + [("a.csv", 1, "Elogio", " \n")]  # exactly the allowed share
    rows += good("b.csv", 2, 3) + [("a.csv", 2, "NA", "A")]  # a quarter lacks a type
    rows += good("b.csv", 4, 2) + good("c.csv", 4, 1) + good("x.txt", 4, 9)
    rows += good("b.csv", 5, 7)
    root, all_rows = new_work_dir(spark, "checked"), landing(spark, rows)
    days = lambda found: sorted((r.load_date.day, r.files, r.cases, r.published, r.total_cases) for r in found.collect())
    star = lambda: Counter(map(tuple, checked_star.published_star(spark, root)[FACT].collect()))

    expected = [(1, 1, 20, True, 20), (2, 2, 4, False, 20), (4, 2, 3, True, 23), (5, 1, 7, True, 28)]
    assert days(checked_star.publish_checked_days(spark, all_rows, root, dt.date(2026, 3, 1))) == expected[:1]
    before, files = star(), sorted(checked_star.published_star(spark, root)[FACT].inputFiles())
    assert days(checked_star.publish_checked_days(spark, all_rows, root, dt.date(2026, 3, 3))) == expected[:2]
    assert star() == before and sorted(checked_star.published_star(spark, root)[FACT].inputFiles()) == files
    held = read_layer(spark, f"{root}/{checked_star.HELD_BACK_DIR}").collect()
    assert {(r.landing_file, r.landed_at.day) for r in held} == {("a.csv", 2), ("b.csv", 2)}
    assert held[0].reason == "25.00 % of the day's cases have no type or no agency, over the 5.00 % allowed"

    assert days(checked_star.publish_checked_days(spark, all_rows, root)) == expected
    assert star().total() == 28
    empty = new_work_dir(spark, "checked")
    assert days(checked_star.publish_checked_days(spark, all_rows.where("false"), empty)) == []
    assert checked_star.published_star(spark, empty) is None


def test_all_days_published_hold_the_current_cases(spark, folders):
    rows = tables.case_submissions(spark, folders["odd"])
    found = checked_star.publish_checked_days(spark, rows, new_work_dir(spark, "checked"), most_unusable=1.0)
    last = found.orderBy(F.desc("load_date")).first()
    assert found.where("not published").count() == 0
    assert last.total_cases == queries.headline_kpis(spark, folders["odd"]).first()[0]


def test_rare_combinations_are_coarsened_step_by_step(spark):
    counts = {("Elogio", "A", "x"): 5, ("Elogio", "A", "y"): 3, ("Elogio", "A", "z"): 2, ("Elogio", "B", "x"): 4, ("Elogio", None, None): 1, ("Outro", "A", "x"): 2}
    rows = [("2026-03-05T10:00:00+00:00", *names) for names, n in counts.items() for _ in range(n)]
    trusted = spark.createDataFrame(rows, "_ingested_at string, tipo_manifestacao string, nome_orgao string, assunto string")
    root = new_work_dir(spark, "release")
    found = {tuple(r)[1:4]: r.cases for r in release.release_case_counts(spark, trusted, root).collect()}
    assert found == {("Elogio", "A", "x"): 5, ("Elogio", "A", None): 5, ("Elogio", None, None): 5}
    report = {r.step: r.cases for r in read_layer(spark, f"{root}/{release.REPORT_DIR}").collect()}
    assert report == {"subject withheld": 11, "agency and subject withheld": 6, "left out": 2}
    assert {tuple(r)[1:4]: r.cases for r in release.release_case_counts(spark, trusted, root, 1).collect()} == counts


@pytest.mark.parametrize("tile_rows", [3, 5000])
def test_precedents_equal_all_pairs(spark, tile_rows):
    rng = random.Random(3)
    vocabulary = ["água", "buraco", "luz", "ônibus", "praça", "escola", "Rua", "posto", "lixo"]
    letter = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(1, 6)))
    rows = [(rng.choice("AAAAB"), rng.choice(["s", "s", "t"]), letter(), rng.choice([None, "r1", "r2"])) for _ in range(150)]
    rows += rows[:9] + [("C", "s", "escola", None), ("A", "", "escola", None), (None, "s", "escola", None), ("A", None, "escola", "r1"), ("A", "s", None, "r1"), ("A", "s", "luz", "r1"), ("A", "s", "", None)]
    words = lambda text: {w.lower() for w in text.split() if len(w) >= 4}
    usable = {r for r in rows if r[0] is not None and r[1] and r[2] is not None}
    expected = set()
    for agency, subject, prompt, reply in usable:
        if reply is None:
            alike = lambda other: len(words(prompt) & words(other)) / max(1, len(words(prompt) | words(other)))
            near = sorted((-alike(p), p, r) for a, s, p, r in usable if (a, s) == (agency, subject) and r is not None and alike(p))
            expected |= {(agency, subject, prompt, i + 1, p, r, -s) for i, (s, p, r) in enumerate(near[:3])}
    trusted = spark.createDataFrame(rows, "nome_orgao string, assunto string, prompt string, completion string")
    found = list(map(tuple, precedents.reply_precedents(trusted, tile_rows=tile_rows).collect()))
    assert set(found) == expected and len(found) == len(expected) > 50
    assert precedents.reply_precedents(trusted.where("false")).count() == 0
