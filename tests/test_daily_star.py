"""The daily star load against a plain replay of the days, on the odd tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseflow.functions import instant_text
from caseflow.operators.layers import to_raw, to_trusted
from caseflow.plans import daily_star, queries
from caseflow.schema import STAR_TABLES
from caseflow.session import new_work_dir
from caseflow.sources import tables
from caseflow.sources.landing import csv_rows


@pytest.fixture(scope="module")
def landing(spark, folders):
    """Real rows dealt to made-up files that are rewritten on the same day and on later ones."""
    rows = tables.case_submissions(spark, folders["odd"]).limit(300)
    dealt = F.pmod(F.xxhash64("prompt", "assunto"), F.lit(24)).cast("int")
    hours = F.make_dt_interval(F.lit(0), dealt * 5)
    return rows.withColumns({"landing_file": F.format_string("in/%d.csv", dealt % 7), "landed_at": F.lit(dt.datetime(2026, 1, 5, 3)) + hours}).cache()


def replayed(landing):
    """The cases after all days, with keys given day by day, in plain Python."""
    trusted = to_trusted(to_raw(csv_rows(landing), instant_text("landed_at"), keep=("landing_file", "landed_at")), "2026-07-01T00:00:00+00:00")
    rows = trusted.withColumn("day", F.to_date("landed_at")).collect()
    keys, files = {name: {} for name in ("type", "agency", "tags", "time")}, {}
    order = lambda member: tuple((v is not None, v) for v in member)
    for day in sorted({r["day"] for r in rows}):
        today = [r for r in rows if r["day"] == day]
        last = {}
        for r in today:
            last[r["landing_file"]] = max(r["landed_at"], last.get(r["landing_file"], r["landed_at"]))
        today = [r for r in today if r["landed_at"] == last[r["landing_file"]]]
        members = lambda r: {"type": (r["tipo_manifestacao"],), "agency": (r["nome_orgao"],), "tags": (r["prompt_safety_issues_clean"], r["response_safety_issues_clean"]), "time": (r["_ingested_at"],)}
        for name, known in keys.items():
            for member in sorted({members(r)[name] for r in today} - set(known), key=order):
                known[member] = len(known) + 1
        for file in last:
            files[file] = [(members(r), r) for r in today if r["landing_file"] == file]
    cases = Counter()
    for m, r in (case for rows in files.values() for case in rows):
        key = lambda name: None if m[name] == (None,) else keys[name][m[name]]
        cases[key("type"), key("agency"), key("tags"), key("time"), r["assunto"], 1, r["tipo_manifestacao"], r["nome_orgao"]] += 1
    return cases


def contents(spark, root):
    return {name: Counter(map(tuple, spark.read.parquet(f"{root}/{name}").collect())) for name in STAR_TABLES}


def test_daily_loads_equal_one_load_and_a_plain_replay(spark, landing):
    expected = replayed(landing)
    days = [r["day"] for r in landing.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()]
    daily, at_once = new_work_dir(spark, "daily"), new_work_dir(spark, "at_once")
    for day in days:
        daily_star.load_landed_files(spark, landing, daily, day, buckets=4)
    daily_star.load_landed_files(spark, landing, at_once, buckets=4)
    assert Counter(map(tuple, daily_star.stored_cases(spark, daily).collect())) == expected
    assert contents(spark, daily) == contents(spark, at_once)

    before = contents(spark, daily)
    daily_star.load_landed_files(spark, landing, daily, days[-1], buckets=4)  # the last day again
    daily_star.load_landed_files(spark, landing, daily, days[-1] + dt.timedelta(days=9), buckets=4)  # days without files
    assert contents(spark, daily) == before


def test_query_holds_the_cases_of_the_full_build(spark, folders):
    names = ["assunto", "quantidade", "tipo_manifestacao", "nome_orgao"]
    found = Counter(map(tuple, queries.incremental_star_load(spark, folders["sf0.001"]).select(names).collect()))
    assert found == Counter(map(tuple, queries.star_denormalize(spark, folders["sf0.001"]).select(names).collect()))
