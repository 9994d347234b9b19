"""Daily load of newly landed files into a stored star whose keys never change.

Below the star's root lie the four dimensions, which only grow, and the fact, whose rows
know their landing file so that a rewritten file replaces its own. A dimension member keeps
its key for good, also when no case has it any longer, so exports and bookmarks that hold
keys stay valid.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import calendar_parts, instant_text, parse_instant
from caseflow.operators.keys import number_members
from caseflow.operators.layers import to_raw, to_trusted
from caseflow.operators.star import FACT_COLUMNS, SAFETY_PAIR, build_fact, denormalize
from caseflow.plans.stages import measured_dimension
from caseflow.plans.upsert import VERSION_COLUMN, newer_versions, replace_files, stored_table
from caseflow.schema import AGENCY, DIM_AGENCY, DIM_SAFETY, DIM_TIME, DIM_TYPE, FACT, INGESTED_AT, SUBJECT, TYPE
from caseflow.session import saved_table, use_utc
from caseflow.sources.landing import csv_rows, rows_of_versions
from caseflow.sources.layers import read_star

# Each dimension's key and the columns that make a member.
MEMBERS = {
    DIM_TYPE: ("sk_tipo", [TYPE]),
    DIM_AGENCY: ("sk_orgao", [AGENCY]),
    DIM_SAFETY: ("sk_safety", SAFETY_PAIR),
    DIM_TIME: ("sk_tempo", ["ingested_at"]),
}

CASE_SCHEMA = "sk_tipo int, sk_orgao int, sk_safety int, sk_tempo int, assunto string, quantidade int, tipo_manifestacao string, nome_orgao string"


def versions_by_day(rows: DataFrame) -> DataFrame:
    """The last version of each landing file within each UTC day, as (landing_file, day, landed_at)."""
    return rows.groupBy("landing_file", F.to_date("landed_at").alias("day")).agg(F.max("landed_at").alias("landed_at"))


def add_members(spark: SparkSession, rows: DataFrame, path: str, key: str, columns: list[str]) -> None:
    """Append the members of ``rows`` that the dimension at ``path`` lacks.

    They get the next free numbers, by the day they were first seen (column day), then in
    ascending order with null first. Numbering sees new members only, never case rows.
    """
    first_seen = rows.groupBy(*columns).agg(F.min("day").alias("day"))
    known = stored_table(spark, path)
    used = 0
    if known is not None:
        used = known.agg(F.max(key)).first()[0] or 0
        same = [first_seen[c].eqNullSafe(known[c]) for c in columns]
        first_seen = first_seen.join(known, same, "left_anti")
    new = saved_table(first_seen, key)
    if new.isEmpty():
        return
    numbered = number_members(new, ["day", *columns], key, method="auto").withColumn(key, (F.col(key) + used).cast("int")).select(key, *columns)
    if columns == ["ingested_at"]:
        numbered = numbered.withColumns(calendar_parts("ingested_at"))
    numbered.write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)


def load_landed_files(spark: SparkSession, landing: DataFrame, root: str, until: dt.date | None = None, buckets: int = 64) -> None:
    """Bring the star at ``root`` up to the end of the UTC day ``until`` (default: all days).

    ``landing`` holds the rows of all file versions. Versions that the star has, or newer
    ones of their file, are skipped, so loading a day again changes nothing, and neither
    does a day without new files. Several waiting days are loaded at once with the result
    that one load for each day gives. Dimensions are written before the fact: after a load
    that broke off, the same call finishes it with the same keys.
    """
    use_utc(spark)
    rows = csv_rows(landing)
    if until is not None:
        rows = rows.where(F.col("landed_at") < F.lit(until + dt.timedelta(days=1)).cast("timestamp"))
    fact_path = posixpath.join(root, FACT)
    versions = saved_table(newer_versions(spark, versions_by_day(rows), fact_path), "landed_versions")
    if versions.isEmpty():
        return
    landed = rows_of_versions(rows, versions.select("landing_file", "landed_at"))
    raw = to_raw(landed, instant_text("landed_at"), keep=("landing_file", "landed_at"))
    trusted = to_trusted(raw, "1970-01-01T00:00:00+00:00").select("landing_file", "landed_at", TYPE, AGENCY, *SAFETY_PAIR, INGESTED_AT, SUBJECT)
    trusted = saved_table(trusted, "landed_cases").withColumns({"day": F.to_date("landed_at"), "ingested_at": parse_instant(INGESTED_AT)})
    for name, (key, columns) in MEMBERS.items():
        add_members(spark, trusted, posixpath.join(root, name), key, columns)
    dims = {name: measured_dimension(spark, posixpath.join(root, name)) for name in MEMBERS}
    latest = saved_table(versions.groupBy("landing_file").agg(F.max("landed_at").alias("landed_at")), "latest_versions")
    fact = build_fact(rows_of_versions(trusted, latest), dims, keep=("landing_file", "landed_at"))
    replace_files(spark, fact.withColumnRenamed("landed_at", VERSION_COLUMN), latest, fact_path, buckets)


def stored_cases(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact's rows with type and agency names; a null name has a null key.

    No rows if nothing was loaded yet.
    """
    if stored_table(spark, posixpath.join(root, FACT)) is None:
        return spark.createDataFrame([], CASE_SCHEMA)
    star = read_star(spark, root)
    return denormalize(star[FACT].select(*FACT_COLUMNS), star[DIM_TYPE], star[DIM_AGENCY])
