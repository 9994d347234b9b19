"""Bursts of arrivals across restarts, and lasting shifts in daily volumes. All rows are made up for the test."""

import datetime as dt
import itertools
import math
import posixpath

import numpy as np
from pyspark.sql import functions as F

from caseflow.operators import shifts
from caseflow.session import new_work_dir
from caseflow.streaming import bursts, ingest
from caseflow.streaming.notifications import NOTIFICATION_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12)


def delivery(name, minutes, *keys, event="ObjectCreated:Put"):
    at = T0 + dt.timedelta(minutes=minutes)
    return name, at, [(event, at, "bucket", key, 1, name) for key in keys]


def test_bursts_are_reported_once_when_over(spark):
    root = new_work_dir(spark, "test_bursts")
    source, ticks, out, checkpoint = (posixpath.join(root, name) for name in ("in", "ticks", "out", "_cp"))

    def run(rows, tick_minutes):
        spark.createDataFrame(rows, NOTIFICATION_SCHEMA).write.mode("append").parquet(source)
        bursts.mark_time(spark, ticks, F.lit(T0 + dt.timedelta(minutes=tick_minutes)))
        ingest.run_to_end(bursts.start_burst_reports(spark, source, ticks, out, checkpoint))
        found = bursts.reported_bursts(spark, out).collect()
        return sorted(((r.burst_start - T0).seconds / 60, (r.burst_end - T0).seconds / 60, r.deliveries, r.files) for r in found)

    first = [delivery("a", 0, "x.csv", "y+z.csv"), delivery("b", 59, "x.csv"), delivery("c", 80, "x.tmp"), delivery("d", 119, "w.csv"), ("e", T0, None)]
    assert run(first, 130) == [(0, 59, 2, 2)]
    assert run([first[0], delivery("f", 150, "v.csv"), delivery("g", 160, "u.csv", event="ObjectRemoved:Delete")], 150) == [(0, 59, 2, 2)]
    assert run([first[0], first[3]], 400) == [(0, 59, 2, 2), (119, 150, 2, 2)]


def brute_force(counts, least, weight):
    """The best cuts among all possible ones."""
    price = weight * np.mean(np.diff(counts) ** 2) / 2 * math.log(len(counts))
    found = []
    for number in range(len(counts) // least):
        for cuts in itertools.combinations(range(least, len(counts) - least + 1), number):
            runs = np.split(np.array(counts, float), cuts)
            if min(map(len, runs)) >= least:
                found.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + number * price, 9), number, cuts))
    return list(min(found)[2])


def test_cuts_equal_the_best_of_all():
    rng = np.random.default_rng(5)
    series = [np.repeat(rng.integers(0, 9, 4), 3) + rng.integers(0, 3, 12) for _ in range(40)] + [np.zeros(12), np.arange(12), np.array([0, 0, 0, 9, 9, 9, 0, 0, 0])]
    cuts = [shifts.level_shifts(s, 2, 0.7) for s in series]
    assert cuts == [brute_force(s, 2, 0.7) for s in series] and any(cuts)
    assert cuts == [shifts.level_shifts(s * 1000, 2, 0.7) for s in series]
    assert shifts.level_shifts(np.array([]), 2) == shifts.level_shifts(np.array([5]), 1) == []


def test_planted_shifts_are_found(spark):
    first = dt.date(2026, 1, 5)
    cases = [(agency, f"{first + dt.timedelta(days=day)}T10:00:00+00:00") for agency, before, after in (("A", 2, 9), ("B", 4, 4), (None, 1, 8)) for day in range(60) for _ in range((before if day < 30 else after) + day % 2)]
    replies = [(" A ", dt.datetime(2026, 2, 1) + dt.timedelta(days=day)) for day in range(40) for _ in range(6 if day < 20 else 0)] + [("B", dt.datetime(2026, 3, 12))]
    trusted = spark.createDataFrame(cases, "nome_orgao string, _ingested_at string")
    answered = spark.createDataFrame(replies, "nome_orgao string, answered_at timestamp")
    found = sorted(map(tuple, shifts.volume_shifts(trusted, answered).collect()))
    assert found == [("cases", "A", first + dt.timedelta(days=30), 2.5, 9.5), ("replies", "A", dt.date(2026, 2, 21), 6.0, 0.0)]
    assert shifts.volume_shifts(trusted.where("false"), answered.where("false")).count() == 0
