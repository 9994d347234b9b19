"""Data-quality profiles of the raw and trusted layers, and censuses of landed values.

Reports are long tables of (section, item, value, rank), which stay distributed; only
the JSON sink packs them into one document.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from caseflow.functions import capitalize_first, clean_safety_tags, normalize_whitespace
from caseflow.operators.ranking import count_rows, rank_by_count
from caseflow.session import ship_with_tasks
from caseflow.schema import (
    AGENCY,
    COMPLETION,
    INGESTED_AT,
    LANDING_COLUMNS,
    NULL_TOKENS,
    PROMPT,
    PROMPT_TAGS,
    PROMPT_TAGS_CLEAN,
    RAW_COLUMNS,
    RESPONSE_TAGS,
    TYPE,
)

ship_with_tasks(__name__)

REPORT_COLUMNS = ("section", "item", "value", "rank")
NULL_GROUP_NAME = "nan"
ALREADY_NULL_TOKEN = "<null>"


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and ordered column names."""
    return df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows",
        F.lit(len(df.columns)).alias("total_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
    )


def _position(column_name: Column, columns: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(c) for c in columns]), column_name).cast("int")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls in each column, zeros included, in one aggregate over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "column_name", "nulls")
    return long.select("column_name", _position(F.col("column_name"), df.columns).alias("position"), "nulls")


def distributions_with_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequencies of each of ``columns`` with the null group kept, in one scan.

    Returns (column_name, value, rows, rank); rank is rows descending, then value
    ascending with null first.
    """
    sets = [[c] for c in columns]
    grouped = df.groupingSets(sets, *columns).agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid")
    )
    n = len(columns)
    parts = []
    for i, c in enumerate(columns):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        parts.append(
            grouped.where(F.col("_gid") == gid).select(
                F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "rows"
            )
        )
    long = reduce(DataFrame.unionByName, parts)
    return long.withColumn("rank", rank_by_count("rows", "value", ["column_name"]))


def _report_rows(section: str, item: Column, value: Column, rank: Column) -> list[Column]:
    return [
        F.lit(section).alias("section"),
        item.alias("item"),
        value.cast("string").alias("value"),
        rank.cast("int").alias("rank"),
    ]


def _scalar(spark, section: str, value: Column) -> DataFrame:
    return spark.range(1).select(*_report_rows(section, F.lit(""), value, F.lit(1)))


def _distribution_sections(df: DataFrame, specs: list[tuple[str, str, bool, int | None]]) -> list[DataFrame]:
    """Distribution sections of several columns from one grouping-sets pass.

    ``specs`` holds (column, section, keep_null, limit). A kept null group is named
    'nan'; ``limit`` keeps only the largest groups.
    """
    columns = [c for c, _, _, _ in specs]
    dist = distributions_with_nulls(df, columns)
    sections = []
    for column, section, keep_null, limit in specs:
        rows = dist.where(F.col("column_name") == column)
        if not keep_null:
            rows = rows.where(F.col("value").isNotNull())
        item = F.coalesce(F.col("value"), F.lit(NULL_GROUP_NAME)) if keep_null else F.col("value")
        ranked = rows.select(item.alias("item"), "rows").withColumn("rank", rank_by_count("rows", "item"))
        if limit is not None:
            ranked = ranked.where(F.col("rank") <= limit)
        sections.append(ranked.select(*_report_rows(section, F.col("item"), F.col("rows"), F.col("rank"))))
    return sections


def _shape_sections(df: DataFrame, timestamp_text: str, with_total_columns: bool) -> list[DataFrame]:
    """Timestamp, row count, columns and null counts; rows and nulls from one aggregate."""
    spark = df.sparkSession
    columns = list(df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    ).unpivot([], ["_rows", *columns], "column_name", "n")
    is_total = F.col("column_name") == "_rows"
    position = _position(F.col("column_name"), columns)
    counted = counts.select(
        F.when(is_total, F.lit("total_rows")).otherwise(F.lit("null_counts")).alias("section"),
        F.when(is_total, F.lit("")).otherwise(F.col("column_name")).alias("item"),
        F.col("n").cast("string").alias("value"),
        F.when(is_total, F.lit(1)).otherwise(position).cast("int").alias("rank"),
    )
    sections = [_scalar(spark, "timestamp", F.lit(timestamp_text)), counted]
    if with_total_columns:
        sections.append(_scalar(spark, "total_columns", F.lit(len(columns))))
    positions = spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)], "item string, position int")
    sections.append(
        positions.select(*_report_rows("columns", F.col("item"), F.col("position"), F.col("position")))
    )
    return sections


def raw_quality_report(raw: DataFrame, run_ts_text: str) -> DataFrame:
    """Profile of the raw layer as (section, item, value, rank).

    Sections: timestamp, total_rows, total_columns, columns, null_counts and, when the
    columns exist, the raw type distribution and the clean prompt-tag distribution, both
    with the null group named 'nan'. Two passes over the table: one aggregate for the
    counts, one grouping-sets aggregate for both distributions.
    """
    sections = _shape_sections(raw, run_ts_text, with_total_columns=True)
    specs = [
        (c, name, True, None)
        for c, name in ((TYPE, "tipo_manifestacao_dist"), (PROMPT_TAGS_CLEAN, "safety_prompt_dist"))
        if c in raw.columns
    ]
    if specs:
        sections.extend(_distribution_sections(raw, specs))
    return reduce(DataFrame.unionByName, sections)


def raw_quality_reports(raw: DataFrame, key: str, run_ts: str = INGESTED_AT) -> DataFrame:
    """The raw quality report of each value of ``key``, one row each with RAW_REPORT_SECTIONS as columns.

    ``run_ts`` is a column that is the same in all rows of a key. The rows are read twice,
    for counts and for distributions, however many keys there are.
    """
    columns = [c for c in RAW_COLUMNS if c in raw.columns]
    nulls = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.count_if(F.col(c).isNull()) for c in columns]))
    counts = raw.groupBy(key).agg(
        F.min(run_ts).alias("timestamp"),
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(len(columns)).alias("total_columns"),
        F.array(*[F.lit(c) for c in columns]).alias("columns"),
        nulls.alias("null_counts"),
    )
    values = raw.select(key, F.explode(F.create_map(F.lit("tipo_manifestacao_dist"), TYPE, F.lit("safety_prompt_dist"), PROMPT_TAGS_CLEAN)).alias("section", "value"))
    counted = values.groupBy(key, "section", F.coalesce("value", F.lit(NULL_GROUP_NAME)).alias("item")).agg(F.count(F.lit(1)).alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), "item")))
    entries = F.transform(ordered, lambda e: F.struct(e["item"], -e["order"]))
    packed = counted.groupBy(key, "section").agg(F.map_from_entries(entries).alias("dist"))
    dists = packed.groupBy(key).pivot("section", ["tipo_manifestacao_dist", "safety_prompt_dist"]).agg(F.first("dist"))
    return counts.join(dists, key).select(key, *RAW_REPORT_SECTIONS)


def trusted_quality_report(trusted: DataFrame, transform_ts_text: str, k: int = 10) -> DataFrame:
    """Profile of the trusted layer as (section, item, value, rank).

    Sections: timestamp, total_rows, columns, null_counts, the cleaned type distribution
    and the k largest agencies; null names are left out of both distributions.
    """
    sections = _shape_sections(trusted, transform_ts_text, with_total_columns=False)
    sections.extend(
        _distribution_sections(
            trusted, [(TYPE, "tipo_manifestacao_dist", False, None), (AGENCY, "nome_orgao_top10", False, k)]
        )
    )
    return reduce(DataFrame.unionByName, sections)


MAP_SECTIONS = ("null_counts", "tipo_manifestacao_dist", "safety_prompt_dist", "nome_orgao_top10")


RAW_REPORT_SECTIONS = (
    "timestamp",
    "total_rows",
    "total_columns",
    "columns",
    "null_counts",
    "tipo_manifestacao_dist",
    "safety_prompt_dist",
)
TRUSTED_REPORT_SECTIONS = (
    "timestamp",
    "total_rows",
    "columns",
    "null_counts",
    "tipo_manifestacao_dist",
    "nome_orgao_top10",
)


def report_document(report: DataFrame, sections: tuple[str, ...]) -> DataFrame:
    """Pack a long report into one row for the JSON sink.

    Scalars become fields, 'columns' an ordered array and the other sections maps of
    item to count, in rank order. Sections are bounded by the number of columns and of
    distinct categories, so the packed row stays small.
    """
    present = set(sections)
    entries = report.groupBy("section").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item", "value"))).alias("entries")
    )
    picked = entries.agg(
        *[
            F.first(F.when(F.col("section") == name, F.col("entries")), ignorenulls=True).alias(name)
            for name in sorted(present)
        ]
    )
    fields = []
    for name, kind in (("timestamp", "string"), ("total_rows", "bigint"), ("total_columns", "int")):
        if name in present:
            fields.append(F.col(name)[0]["value"].cast(kind).alias(name))
    if "columns" in present:
        fields.append(F.transform("columns", lambda e: e["item"]).alias("columns"))
    for name in MAP_SECTIONS:
        if name in present:
            pairs = F.transform(name, lambda e: F.struct(e["item"], e["value"].cast("bigint")))
            fields.append(F.map_from_entries(pairs).alias(name))
    return picked.select(*fields)


def null_token_census(landing: DataFrame, columns=LANDING_COLUMNS, tokens=NULL_TOKENS) -> DataFrame:
    """How often each null token (and '<null>' for fields already null) appears in each
    landing column, before null-token handling; rows > 0 only.

    Each field is first reduced to a short token code (null for ordinary text), so only
    narrow rows are stacked and counted, with a map-side partial aggregate.
    """
    present = [c for c in columns if c in landing.columns]
    codes = [
        F.when(F.col(c).isNull(), F.lit(ALREADY_NULL_TOKEN)).when(F.col(c).isin(*tokens), F.col(c)).alias(c)
        for c in present
    ]
    stacked = landing.select(*codes).unpivot([], present, "column_name", "token")
    return count_rows(stacked.where(F.col("token").isNotNull()), ["column_name", "token"], "rows")


def type_variants(raw: DataFrame) -> DataFrame:
    """Every raw spelling of type with its cleaned value and row count."""
    counts = count_rows(raw, [TYPE], "rows")
    return counts.select(
        F.col(TYPE).alias("raw_value"),
        capitalize_first(normalize_whitespace(TYPE)).alias("clean_value"),
        "rows",
    )


def safety_tag_census(raw: DataFrame) -> DataFrame:
    """Every raw spelling of prompt and response tags with its clean tag and row count,
    both sides in one scan."""
    dist = distributions_with_nulls(raw, [PROMPT_TAGS, RESPONSE_TAGS])
    side = F.when(F.col("column_name") == PROMPT_TAGS, F.lit("prompt")).otherwise(F.lit("response"))
    return dist.select(
        side.alias("side"),
        F.col("value").alias("raw_value"),
        clean_safety_tags("value").alias("clean_value"),
        "rows",
    )


def text_length_profile(trusted: DataFrame) -> DataFrame:
    """Per cleaned type (null as a group): rows, nulls, mean and largest lengths in code
    points of the letter and the reply."""
    p, c = F.length(PROMPT), F.length(COMPLETION)
    return trusted.groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(PROMPT).isNull()).alias("prompt_nulls"),
        F.count_if(F.col(COMPLETION).isNull()).alias("completion_nulls"),
        F.avg(p).alias("prompt_avg_chars"),
        F.avg(c).alias("completion_avg_chars"),
        F.max(p).cast("int").alias("prompt_max_chars"),
        F.max(c).cast("int").alias("completion_max_chars"),
    )


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn").lower()


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Canonical decomposition, combining marks removed, then full lower-casing."""
    return names.map(_fold, na_action="ignore")


def agency_name_variants(trusted: DataFrame) -> DataFrame:
    """Agency names that differ only in case or accents, grouped for review.

    Folding runs on the distinct names only, after a partial aggregate of the rows.
    """
    names = count_rows(trusted.where(F.col(AGENCY).isNotNull()), [AGENCY], "rows")
    folded = names.withColumn("folded_name", fold_name(AGENCY))
    groups = folded.groupBy("folded_name").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return folded.join(groups, "folded_name").select("folded_name", AGENCY, "rows", "variants")
