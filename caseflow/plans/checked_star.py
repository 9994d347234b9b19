"""Daily load that checks each day's files before the dashboard sees them.

A day with too many cases that lack a type or an agency is held back as a whole; the
versions of its files that were published last stay in force.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import instant_text
from caseflow.operators.layers import to_raw, to_trusted
from caseflow.plans.daily_star import versions_by_day
from caseflow.plans.stages import REFINED_DIR, refined_stage
from caseflow.plans.upsert import stored_table
from caseflow.schema import AGENCY, TYPE
from caseflow.session import saved_table, use_utc
from caseflow.sources.landing import csv_rows, rows_of_versions
from caseflow.sources.layers import read_layer, read_star, write_layer

DAYS_DIR = "checked_days"
HELD_BACK_DIR = "held_back_files"
STARS_DIR = "stars"


def check_days(versions: DataFrame, most_unusable: float) -> DataFrame:
    """The verdict on each landing day, and the published cases after it.

    ``versions`` holds one row for each file and day with its cases and unusable ones. What
    a published version adds is the difference to the file's published version before it.
    """
    days = versions.groupBy("load_date").agg(F.count(F.lit(1)).alias("files"), F.sum("cases").alias("cases"), (F.sum("unusable") / F.sum("cases")).alias("unusable_share"))
    days = days.withColumn("published", F.col("unusable_share") <= most_unusable)
    before = F.lag("cases", 1, 0).over(Window.partitionBy("landing_file").orderBy("landed_at"))
    # One row for each day of the calendar is small whatever the number of cases.
    added = versions.join(F.broadcast(days.where("published").select("load_date")), "load_date").withColumn("added", F.col("cases") - before)
    added = added.groupBy("load_date").agg(F.sum("added").alias("added"))
    total = F.sum(F.coalesce("added", F.lit(0))).over(Window.orderBy("load_date"))
    return days.join(added, "load_date", "left").withColumn("total_cases", total).drop("added")


def publish_checked_days(spark: SparkSession, landing: DataFrame, root: str, until: dt.date | None = None, most_unusable: float = 0.05) -> DataFrame:
    """Check all landing days up to ``until`` (default: all) and publish the star of the good ones.

    ``landing`` holds the rows of all file versions; the days must be over, as a day is
    judged once by the last version of each of its files. A day is held back if more than
    ``most_unusable`` of its cases have no type or no agency. ``root/held_back_files`` lists
    the versions of such days with the reason. Returns the stored verdicts, one for each day.

    Every star has a folder of its own, and readers find it by the verdicts, which are
    written last: they never see half a star, and a run that broke off can be repeated.
    If no other days are good than before, the published star isn't touched.
    """
    use_utc(spark)
    rows = csv_rows(landing)
    if until is not None:
        rows = rows.where(F.col("landed_at") < F.lit(until + dt.timedelta(days=1)).cast("timestamp"))
    landed = rows_of_versions(rows, saved_table(versions_by_day(rows).select("landing_file", "landed_at"), "landed_versions"))
    trusted = _trusted(landed)
    unusable = F.coalesce(TYPE, F.lit("")).eqNullSafe("") | F.coalesce(AGENCY, F.lit("")).eqNullSafe("")
    versions = trusted.groupBy("landing_file", "landed_at").agg(F.count(F.lit(1)).alias("cases"), F.count_if(unusable).alias("unusable"))
    versions = saved_table(versions.withColumn("load_date", F.to_date("landed_at")), "checked_versions")
    days = saved_table(check_days(versions, most_unusable), "checked_days")

    judged = versions.join(F.broadcast(days.select("load_date", "published", "unusable_share")), "load_date")
    reason = F.format_string("%.2f %% of the day's cases have no type or no agency, over the %.2f %% allowed", F.col("unusable_share") * 100, F.lit(most_unusable * 100.0))
    write_layer(judged.where("not published").select("load_date", "landing_file", "landed_at", reason.alias("reason")), posixpath.join(root, HELD_BACK_DIR))

    good = _published_days(days)
    if good and good != _published_days(stored_table(spark, posixpath.join(root, DAYS_DIR))):
        in_force = judged.where("published").groupBy("landing_file").agg(F.max("landed_at").alias("landed_at"))
        current = _trusted(rows_of_versions(rows, saved_table(in_force, "versions_in_force")))
        refined_stage(spark, current, _star_root(root, good))
    write_layer(days, posixpath.join(root, DAYS_DIR))
    spark.catalog.refreshByPath(posixpath.join(root, DAYS_DIR))
    return read_layer(spark, posixpath.join(root, DAYS_DIR))


def published_star(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The five tables of the star in force, or None if no day was published yet."""
    good = _published_days(stored_table(spark, posixpath.join(root, DAYS_DIR)))
    return read_star(spark, posixpath.join(_star_root(root, good), REFINED_DIR)) if good else None


def _trusted(rows: DataFrame) -> DataFrame:
    return to_trusted(to_raw(rows, instant_text("landed_at"), keep=("landing_file", "landed_at")), "1970-01-01T00:00:00+00:00")


def _published_days(days: DataFrame | None) -> list[dt.date]:
    return [] if days is None else sorted(r["load_date"] for r in days.where("published").select("load_date").collect())


def _star_root(root: str, good: list[dt.date]) -> str:
    return posixpath.join(root, STARS_DIR, f"{good[-1]}-{len(good)}")
