"""Measured broadcasts and the shared folder."""

import contextlib
import io

from pyspark.sql import functions as F

from caseflow.session import broadcast_within, new_work_dir, shared_root


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_within_the_measured_bound(spark):
    big = spark.range(0, 1000).withColumn("k", F.col("id") % 50)
    small = spark.range(0, 50).withColumnRenamed("id", "k")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        within = big.join(broadcast_within(small, F.lit(8), 50 * 8), "k", "left_semi")
        beyond = big.join(broadcast_within(small.where(F.col("k") >= 0), F.lit(8), 50 * 8 - 1), "k", "left_semi")
        assert "BroadcastHashJoin" in physical_plan(within)
        assert "BroadcastHashJoin" not in physical_plan(beyond)
        assert within.count() == beyond.count() == 1000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_work_dirs_are_fresh_and_below_the_shared_root(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))
