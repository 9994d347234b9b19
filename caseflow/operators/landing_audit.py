"""Audits of the landing area: object versions, late and rewritten files, duplicates,
and what was loaded against what landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import path_suffix
from caseflow.operators.ranking import count_rows
from caseflow.schema import AGENCY, INGESTED_AT, LANDING_COLUMNS, TYPE
from caseflow.session import broadcast_within, row_bytes, saved_table
from caseflow.sources.landing import MAX_VERSION_LIST_BYTES, is_csv_key

# A folder sequence YYYY/MM/DD/ that starts a path segment.
_FOLDER_DATE = r"(?<![^/])(\d{4}/\d{2}/\d{2})(?=/)"


def path_date(key: str | Column) -> Column:
    """The first 'YYYY/MM/DD/' folder sequence of a key that is a valid calendar date."""
    key = F.col(key) if isinstance(key, str) else key
    candidates = F.regexp_extract_all(key, F.lit(_FOLDER_DATE), 1)
    dates = F.transform(candidates, lambda c: F.try_to_timestamp(c, F.lit("yyyy/MM/dd")).cast("date"))
    return F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(1))


def file_version_history(files: DataFrame) -> DataFrame:
    """Per (bucket, object_key): versions, first and last landing, latest size and tag."""
    return files.groupBy("bucket", "object_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("size_bytes", "landed_at").alias("latest_size_bytes"),
        F.max_by("etag", "landed_at").alias("latest_etag"),
    )


def late_files(files: DataFrame) -> DataFrame:
    """Object versions whose UTC landing day is after the date in their folder path."""
    dated = files.select(
        "bucket", "object_key", "landed_at", path_date("object_key").alias("path_date")
    )
    late = dated.withColumn("days_late", F.date_diff(F.to_date("landed_at"), F.col("path_date")))
    return late.where(F.col("days_late") >= 1)


def landing_suffix_census(files: DataFrame) -> DataFrame:
    """Object versions and bytes per file suffix, and whether that suffix starts an ingest."""
    per_suffix = files.groupBy(path_suffix("object_key").alias("suffix")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("total_bytes")
    )
    return per_suffix.withColumn("fires_ingest", F.col("suffix") == F.lit("csv"))


def file_version_diff(rows: DataFrame, columns=LANDING_COLUMNS) -> DataFrame:
    """For consecutive versions of each rewritten landing file: rows kept, added, removed.

    Rows are compared as multisets of ``columns`` with null equal to null. Each row of a
    rewritten file counts once as a later and once as an earlier row; one grouping by
    content then holds both sides, and kept is the sum of the smaller ones.
    """
    order = Window.partitionBy("landing_file").orderBy("landed_at")
    versions = rows.select("landing_file", "landed_at").distinct()
    versions = versions.select(
        "landing_file", "landed_at", F.lag("landed_at").over(order).alias("_before"), F.lead("landed_at").over(order).alias("_after")
    ).where(F.col("_before").isNotNull() | F.col("_after").isNotNull())
    versions = broadcast_within(versions, row_bytes(versions), MAX_VERSION_LIST_BYTES)

    def side(from_at: str, to_at: str, later: bool) -> Column:
        return F.struct(F.col(from_at).alias("from_landed_at"), F.col(to_at).alias("to_landed_at"), F.lit(later).alias("later"))

    sides = rows.join(versions, ["landing_file", "landed_at"]).select(
        "landing_file", *columns, F.explode(F.array(side("_before", "landed_at", True), side("landed_at", "_after", False))).alias("side")
    )
    pair = ["landing_file", "from_landed_at", "to_landed_at"]
    content = (
        sides.select("landing_file", "side.*", *columns)
        .where(F.col("from_landed_at").isNotNull() & F.col("to_landed_at").isNotNull())
        .groupBy(*pair, *columns)
        .agg(F.count_if(~F.col("later")).alias("from_rows"), F.count_if(F.col("later")).alias("to_rows"))
    )
    return (
        content.groupBy(*pair)
        .agg(F.sum("from_rows").alias("from_rows"), F.sum("to_rows").alias("to_rows"), F.sum(F.least("from_rows", "to_rows")).alias("kept"))
        .withColumns({"added": F.col("to_rows") - F.col("kept"), "removed": F.col("from_rows") - F.col("kept")})
    )


def duplicate_submissions(rows: DataFrame, columns=LANDING_COLUMNS) -> DataFrame:
    """Groups of identical rows (all ``columns`` equal, null equal to null) with at least
    two copies: copies and distinct landing files.

    A first pass counts a 64-bit hash of each row's content and keeps the repeated ones,
    a small table. Only rows with such a hash take part in the exact grouping, so a hash
    collision changes nothing.
    """
    keyed = rows.withColumn("_content_hash", F.xxhash64(*columns))
    repeated = count_rows(keyed, ["_content_hash"], "_n").where(F.col("_n") >= 2).select("_content_hash")
    keyed = keyed.join(saved_table(repeated, "duplicates"), "_content_hash", "left_semi")
    per_file = count_rows(keyed, [*columns, "landing_file"], "_n")
    groups = per_file.groupBy(*columns).agg(F.sum("_n").alias("copies"), F.count("landing_file").alias("files"))
    return groups.where(F.col("copies") >= 2)


def daily_ingest_volume(upserted_raw: DataFrame) -> DataFrame:
    """Files, cases and late files per UTC day of the version's landing instant.

    Cases are counted for each file first; the rest runs over one row a file and day.
    """
    day = F.to_date(F.try_to_timestamp(INGESTED_AT))
    files = count_rows(upserted_raw.select("landing_file", day.alias("load_date")), ["landing_file", "load_date"], "n")
    return files.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").alias("cases"),
        F.count_if(path_date("landing_file") < F.col("load_date")).alias("late_files"),
    )


def late_file_impact(trusted: DataFrame) -> DataFrame:
    """Cases of files that landed after the date in their path, per agency and path month.

    ``trusted`` keeps ``landing_file``. Only groups with a late case have a row.
    """
    day = F.to_date(F.try_to_timestamp(INGESTED_AT))
    files = count_rows(trusted.select(AGENCY, "landing_file", day.alias("landed")), [AGENCY, "landing_file", "landed"], "n")
    dated = files.withColumn("due", path_date("landing_file")).where(F.col("due").isNotNull())
    late_days = F.when(F.col("landed") > F.col("due"), F.date_diff("landed", "due"))
    groups = dated.withColumn("days", late_days).groupBy(AGENCY, F.year("due").alias("ano"), F.month("due").alias("mes")).agg(
        F.sum("n").alias("cases"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("n")).otherwise(0)).alias("late_cases"),
        F.sum(F.col("days") * F.col("n")).alias("late_days"),
    )
    return groups.where(F.col("late_cases") > 0).select(
        AGENCY, "ano", "mes", "cases", "late_cases", (F.col("late_cases") / F.col("cases")).alias("late_share"), (F.col("late_days") / F.col("late_cases")).alias("avg_days_late")
    )


def ingest_reconciliation(
    files: DataFrame, rows: DataFrame, blobs: DataFrame, created_keys: DataFrame
) -> DataFrame:
    """Each landed '.csv' object version against rows loaded, raw bytes held and
    notifications seen.

    ``created_keys`` holds distinct (bucket, object_key) of creation notifications with
    decoded keys. Rows are counted per file version with a partial aggregate first.
    """
    loaded = rows.groupBy(F.col("landing_file").alias("object_key"), "landed_at").agg(
        F.count(F.lit(1)).alias("rows_loaded")
    )
    held = blobs.select("object_key", "landed_at").distinct().withColumn("in_blobs", F.lit(True))
    seen = created_keys.withColumn("notified", F.lit(True))
    csv = files.where(is_csv_key("object_key")).select("bucket", "object_key", "landed_at")
    out = (
        csv.join(loaded, ["object_key", "landed_at"], "left")
        .join(held, ["object_key", "landed_at"], "left")
        .join(seen, ["bucket", "object_key"], "left")
        .select(
            "bucket",
            "object_key",
            "landed_at",
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
            F.coalesce("in_blobs", F.lit(False)).alias("in_blobs"),
            F.coalesce("notified", F.lit(False)).alias("notified"),
        )
    )
    status = (
        F.when(F.col("rows_loaded") > 0, F.lit("parsed"))
        .when(F.col("in_blobs"), F.lit("raw"))
        .otherwise(F.lit("missing"))
    )
    return out.withColumn("status", status)


def month_end_revisions(cases: DataFrame) -> DataFrame:
    """Case counts per type as they stood at each month end, and as they stand now.

    ``cases`` has every version of every file (landing_file, landed_at, type). A month end
    is the first instant of a month, from the month after the first landing to that of the
    last. Cases are counted for each version first; a version then stands at the month ends
    before the next one landed, and the latest one counts as current at all month ends
    since its file first landed.
    """
    counts = saved_table(count_rows(cases, ["landing_file", "landed_at", TYPE], "n"), "month_ends")
    file = Window.partitionBy("landing_file")
    versions = counts.select("landing_file", "landed_at").distinct().select(
        "landing_file",
        "landed_at",
        F.lead("landed_at").over(file.orderBy("landed_at")).alias("next_at"),
        F.min("landed_at").over(file).alias("first_at"),
    )
    span = counts.agg(F.min("landed_at").alias("low"), F.max("landed_at").alias("high"))
    ends = span.select(F.sequence(F.date_trunc("month", "low"), F.date_trunc("month", "high"), F.expr("interval 1 month")).alias("ends")).first()
    month_ends = F.array(*[F.lit(end) for end in (ends["ends"] or [])[1:]]).cast("array<timestamp>")
    stands = lambda end: (F.col("landed_at") < end) & (F.col("next_at").isNull() | (F.col("next_at") >= end))
    latest = lambda end: F.col("next_at").isNull() & (F.col("first_at") < end)
    at_ends = F.filter(
        F.transform(month_ends, lambda end: F.struct(end.cast("date").alias("month_end"), stands(end).alias("stood"), latest(end).alias("stands"))),
        lambda x: x["stood"] | x["stands"],
    )
    dated = versions.select("landing_file", "landed_at", F.explode(at_ends).alias("at")).select("landing_file", "landed_at", "at.*")
    sums = counts.join(dated, ["landing_file", "landed_at"]).groupBy("month_end", TYPE).agg(
        F.sum(F.when(F.col("stood"), F.col("n")).otherwise(0)).alias("reported"), F.sum(F.when(F.col("stands"), F.col("n")).otherwise(0)).alias("current")
    )
    return sums.withColumn("revision", F.col("current") - F.col("reported"))
