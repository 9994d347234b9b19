"""Dashboard figures over case rows.

A figure needs a case's names, tags and load calendar, not its keys. ``case_rows`` takes
them from trusted rows, ``star_case_rows`` from the tables of a written star; both give the
same rows. The total counts every row; distinct counts, distributions and rankings leave null names
out. Ties are broken by name ascending in binary order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import calendar_parts, parse_instant, thousands_label
from caseflow.operators.ranking import count_rows, rank_by_count, top_k
from caseflow.schema import (
    AGENCY,
    ALL_TYPES_OPTION,
    DIM_AGENCY,
    DIM_SAFETY,
    DIM_TIME,
    DIM_TYPE,
    FACT,
    INGESTED_AT,
    PROMPT_TAGS_CLEAN,
    RESPONSE_TAGS_CLEAN,
    SUBJECT,
    TYPE,
)
from caseflow.session import saved_table

CASE_COLUMNS = [TYPE, AGENCY, SUBJECT, "quantidade", PROMPT_TAGS_CLEAN, RESPONSE_TAGS_CLEAN, "ano", "mes", "dia", "dia_semana"]


def case_rows(trusted: DataFrame) -> DataFrame:
    """Trusted rows as the figures use them; an unparsable load text has no calendar."""
    rows = trusted.withColumn("quantidade", F.lit(1)).withColumn("ingested_at", parse_instant(INGESTED_AT))
    return rows.withColumns(calendar_parts("ingested_at")).select(*CASE_COLUMNS)


def star_case_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The same rows from the five tables of a star, by its keys."""
    rows = tables[FACT]
    for name, key in ((DIM_TYPE, "sk_tipo"), (DIM_AGENCY, "sk_orgao"), (DIM_SAFETY, "sk_safety"), (DIM_TIME, "sk_tempo")):
        rows = rows.join(tables[name], key, "left")
    return rows.select(*CASE_COLUMNS)


def headline_kpis(d: DataFrame) -> DataFrame:
    """Total cases, distinct non-null types and distinct non-null agencies (exact).

    Counted over one row for each (type, agency).
    """
    return type_agency_counts(d).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("total_cases"),
        F.count_distinct(TYPE).alias("types"),
        F.count_distinct(AGENCY).alias("agencies"),
    )


def total_cases_label(d: DataFrame) -> DataFrame:
    """The total as a label with dots between thousands."""
    total = d.agg(F.count(F.lit(1)).alias("total_cases"))
    return total.select("total_cases", thousands_label("total_cases").alias("label"))


def count_by_type(d: DataFrame) -> DataFrame:
    """Cases per non-null type with rank 1 for the largest."""
    counts = count_rows(d.where(F.col(TYPE).isNotNull()), [TYPE], "quantidade")
    ranked = counts.withColumn("rank", rank_by_count("quantidade", TYPE))
    return ranked.select(F.col(TYPE).alias("tipo"), "quantidade", "rank")


def share_by_type(d: DataFrame) -> DataFrame:
    """Each non-null type's percentage of the cases with a known type."""
    counts = count_rows(d.where(F.col(TYPE).isNotNull()), [TYPE], "quantidade")
    # The window spans the grouped rows only: one per type.
    total = F.sum("quantidade").over(Window.partitionBy())
    return counts.select(
        F.col(TYPE).alias("tipo"),
        "quantidade",
        (F.lit(100.0) * F.col("quantidade") / total).alias("percent"),
    )


def filter_by_type(d: DataFrame, tipo: str | None) -> DataFrame:
    """Rows of one type by exact binary match, or all rows when ``tipo`` is None."""
    return d if tipo is None else d.where(F.col(TYPE) == F.lit(tipo))


def top_agencies(d: DataFrame, k: int = 10) -> DataFrame:
    """The k non-null agencies with the most cases."""
    counts = count_rows(d.where(F.col(AGENCY).isNotNull()), [AGENCY], "quantidade")
    top = top_k(counts, AGENCY, "quantidade", k)
    return top.select(F.col(AGENCY).alias("orgao"), "quantidade", "rank")


def top_agencies_for_type(d: DataFrame, tipo: str | None, k: int = 10) -> DataFrame:
    """The k agencies with the most cases of one type (all types when None)."""
    return top_agencies(filter_by_type(d, tipo), k)


def top_agencies_every_type(d: DataFrame, k: int = 10) -> DataFrame:
    """The k agencies with the most cases within every non-null type at once."""
    rows = d.where(F.col(TYPE).isNotNull() & F.col(AGENCY).isNotNull())
    top = top_k(count_rows(rows, [TYPE, AGENCY], "quantidade"), AGENCY, "quantidade", k, [TYPE])
    return top.select(F.col(TYPE).alias("tipo"), F.col(AGENCY).alias("orgao"), "quantidade", "rank")


def type_options(d: DataFrame) -> DataFrame:
    """Selector options: position 0 is 'Todos', then the distinct types ascending."""
    types = d.where(F.col(TYPE).isNotNull()).select(TYPE).distinct()
    numbered = types.select(
        F.row_number().over(Window.orderBy(TYPE)).alias("position"), F.col(TYPE).alias("option")
    )
    everything = d.sparkSession.range(1).select(
        F.lit(0).alias("position"), F.lit(ALL_TYPES_OPTION).alias("option")
    )
    return everything.unionByName(numbered)


def detail_listing(d: DataFrame, tipo: str | None = None) -> DataFrame:
    """Type, agency, subject and quantity of every case of the chosen type; no limit."""
    return filter_by_type(d, tipo).select(TYPE, AGENCY, SUBJECT, "quantidade")


def type_agency_counts(d: DataFrame) -> DataFrame:
    """Cases per (type, agency), nulls included: one pass over the case rows that every
    dashboard figure can be derived from."""
    return count_rows(d, [TYPE, AGENCY], "cases")


def dashboard_snapshot(d: DataFrame, k: int = 10) -> DataFrame:
    """Every dashboard figure in one long table (section, filter, item, value, rank).

    The case rows are aggregated once into per-(type, agency) counts; all sections are
    computed from that small table.
    """
    pairs = saved_table(type_agency_counts(d), "dashboard_snapshot")
    total = pairs.agg(F.coalesce(F.sum("cases"), F.lit(0)).alias("v")).select(F.lit("total_cases").alias("item"), "v")
    types = pairs.where(F.col(TYPE).isNotNull()).agg(F.count_distinct(TYPE).alias("v"))
    agencies = pairs.where(F.col(AGENCY).isNotNull()).agg(F.count_distinct(AGENCY).alias("v"))
    kpi = (
        total.unionByName(types.select(F.lit("types").alias("item"), "v"))
        .unionByName(agencies.select(F.lit("agencies").alias("item"), "v"))
        .select(
            F.lit("kpi").alias("section"),
            F.lit("").alias("filter"),
            "item",
            F.col("v").cast("double").alias("value"),
            F.lit(1).alias("rank"),
        )
    )
    by_type = pairs.where(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(F.sum("cases").alias("n"))
    by_type = by_type.withColumn("rank", rank_by_count("n", TYPE))
    type_count = by_type.select(
        F.lit("type_count").alias("section"),
        F.lit("").alias("filter"),
        F.col(TYPE).alias("item"),
        F.col("n").cast("double").alias("value"),
        "rank",
    )
    type_share = by_type.select(
        F.lit("type_share").alias("section"),
        F.lit("").alias("filter"),
        F.col(TYPE).alias("item"),
        (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("value"),
        "rank",
    )
    named = pairs.where(F.col(AGENCY).isNotNull())
    overall = named.groupBy(AGENCY).agg(F.sum("cases").alias("n")).withColumn(
        "filter", F.lit(ALL_TYPES_OPTION)
    )
    per_type = named.where(F.col(TYPE).isNotNull()).select(
        F.col(TYPE).alias("filter"), AGENCY, F.col("cases").alias("n")
    )
    # Ranked apart, as a type can be named like the option for all types.
    top = top_k(overall, AGENCY, "n", k).unionByName(top_k(per_type, AGENCY, "n", k, ["filter"])).select(
        F.lit("top_agency").alias("section"),
        "filter",
        F.col(AGENCY).alias("item"),
        F.col("n").cast("double").alias("value"),
        "rank",
    )
    return reduce(DataFrame.unionByName, [kpi, type_count, type_share, top])


def type_by_agency_matrix(d: DataFrame) -> DataFrame:
    """Cases per (agency, type) with each cell's share of the agency's typed cases."""
    rows = d.where(F.col(AGENCY).isNotNull() & F.col(TYPE).isNotNull())
    cells = count_rows(rows, [AGENCY, TYPE], "cases")
    agency_total = F.sum("cases").over(Window.partitionBy(AGENCY))
    return cells.select(
        AGENCY,
        TYPE,
        "cases",
        agency_total.alias("agency_cases"),
        (F.col("cases") / agency_total).alias("share"),
    )


def cases_by_load_month(d: DataFrame) -> DataFrame:
    """Cases, distinct agencies and distinct types per load month.

    Cases are counted for each (month, agency, type) first, so that the exact distinct
    counts run over few rows.
    """
    groups = count_rows(d.where(F.col("ano").isNotNull()), ["ano", "mes", AGENCY, TYPE], "n")
    return groups.groupBy("ano", "mes").agg(
        F.sum("n").alias("cases"),
        F.count_distinct(AGENCY).alias("agencies"),
        F.count_distinct(TYPE).alias("types"),
    )


def cases_by_weekday(d: DataFrame) -> DataFrame:
    """Cases per load weekday (Sunday = 1) and type, null type as its own group."""
    return count_rows(d.where(F.col("ano").isNotNull()), ["dia_semana", TYPE], "cases")


def monthly_top_agencies(d: DataFrame, k: int = 5) -> DataFrame:
    """The k agencies with the most cases in each load month."""
    rows = d.where(F.col("ano").isNotNull() & F.col(AGENCY).isNotNull())
    top = top_k(count_rows(rows, ["ano", "mes", AGENCY], "cases"), AGENCY, "cases", k, ["ano", "mes"])
    return top.select("ano", "mes", "rank", AGENCY, "cases")


def flagged_share_by_agency(d: DataFrame) -> DataFrame:
    """Per agency: cases, cases with any tag other than 'none', and their share."""
    flagged = (F.col(PROMPT_TAGS_CLEAN) != "none") | (F.col(RESPONSE_TAGS_CLEAN) != "none")
    per_agency = d.where(F.col(AGENCY).isNotNull()).groupBy(AGENCY).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(flagged).alias("flagged")
    )
    return per_agency.withColumn("share", F.col("flagged") / F.col("cases"))


def safety_pair_counts(d: DataFrame) -> DataFrame:
    """Cases per observed tag pair with its percentage of all cases."""
    total = F.sum("cases").over(Window.partitionBy())
    return count_rows(d, [PROMPT_TAGS_CLEAN, RESPONSE_TAGS_CLEAN], "cases").select(
        PROMPT_TAGS_CLEAN,
        RESPONSE_TAGS_CLEAN,
        "cases",
        (F.lit(100.0) * F.col("cases") / total).alias("percent"),
    )


def _named_subjects(d: DataFrame) -> DataFrame:
    return d.where(F.col(SUBJECT).isNotNull() & (F.col(SUBJECT) != ""))


def top_subjects(d: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent non-empty subjects."""
    top = top_k(count_rows(_named_subjects(d), [SUBJECT], "cases"), SUBJECT, "cases", k)
    return top.select(SUBJECT, "cases", "rank")


def top_subjects_per_agency(d: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent non-empty subjects of each agency."""
    rows = _named_subjects(d).where(F.col(AGENCY).isNotNull())
    top = top_k(count_rows(rows, [AGENCY, SUBJECT], "cases"), SUBJECT, "cases", k, [AGENCY])
    return top.select(AGENCY, "rank", SUBJECT, "cases")


def agency_concentration(d: DataFrame, k: int = 10) -> DataFrame:
    """Distinct agencies, their cases, and the shares of the largest and the k largest.

    The k largest come from the top-k path, so no step gathers all agencies in one task.
    """
    counts = count_rows(d.where(F.col(AGENCY).isNotNull()), [AGENCY], "n")
    every = counts.select(
        F.lit(1).alias("agency"), "n", F.lit(0).alias("first_n"), F.lit(0).alias("top_n")
    )
    top = top_k(counts, AGENCY, "n", k).select(
        F.lit(0).alias("agency"),
        F.lit(0).alias("n"),
        F.when(F.col("rank") == 1, F.col("n")).otherwise(0).alias("first_n"),
        F.col("n").alias("top_n"),
    )
    totals = every.unionByName(top).agg(
        F.sum("agency").cast("long").alias("agencies"),
        F.sum("n").cast("long").alias("cases"),
        F.sum("first_n").alias("first_n"),
        F.sum("top_n").alias("top_n"),
    )
    return totals.select(
        F.coalesce("agencies", F.lit(0).cast("long")).alias("agencies"),
        F.coalesce("cases", F.lit(0).cast("long")).alias("cases"),
        (F.lit(100.0) * F.col("first_n") / F.col("cases")).alias("top1_percent"),
        (F.lit(100.0) * F.col("top_n") / F.col("cases")).alias("top10_percent"),
    )


def top_terms_by_type(trusted: DataFrame, k: int = 20, min_length: int = 4) -> DataFrame:
    """The k most frequent letter words per type.

    Words are maximal runs of Unicode letters and marks, lower-cased; shorter words are
    dropped. Words are counted with a partial aggregate, so a long letter or a large type
    is combined where it is read.
    """
    rows = trusted.where(F.col(TYPE).isNotNull() & F.col("prompt").isNotNull())
    words = rows.select(
        TYPE, F.explode(F.split(F.lower("prompt"), r"[^\p{L}\p{M}]+")).alias("term")
    ).where(F.length("term") >= min_length)
    top = top_k(count_rows(words, [TYPE, "term"], "occurrences"), "term", "occurrences", k, [TYPE])
    return top.select(TYPE, "rank", "term", "occurrences")


def agency_reply_rate(trusted: DataFrame) -> DataFrame:
    """Per non-null agency: cases, cases with a reply text, and the share replied."""
    per_agency = trusted.where(F.col(AGENCY).isNotNull()).groupBy(AGENCY).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("completion").isNotNull()).alias("replied")
    )
    return per_agency.withColumn("reply_rate", F.col("replied") / F.col("cases"))


def type_trend_by_month(d: DataFrame) -> DataFrame:
    """Cases per load month and type, and the change from the month before.

    Every type has a row for every month from the first to the last with a typed case; the
    change is null in the first.
    """
    counts = count_rows(d.where(F.col("ano").isNotNull() & F.col(TYPE).isNotNull()), ["ano", "mes", TYPE], "n")
    counts = counts.select(F.make_date("ano", "mes", F.lit(1)).alias("month"), TYPE, "n")
    months = F.sequence(F.min("month").over(Window.partitionBy()), F.max("month").over(Window.partitionBy()), F.expr("interval 1 month"))
    every = counts.select(TYPE, months.alias("months")).distinct().select(TYPE, F.explode("months").alias("month"))
    filled = every.join(counts, ["month", TYPE], "left").withColumn("cases", F.coalesce("n", F.lit(0)).cast("long"))
    before = F.lag("cases").over(Window.partitionBy(TYPE).orderBy("month"))
    return filled.select(F.year("month").alias("ano"), F.month("month").alias("mes"), TYPE, "cases", (F.col("cases") - before).alias("change"))


def reply_length_by_type(trusted: DataFrame) -> DataFrame:
    """Per type, how long replies are against the letters they answer, and how many differ.

    The median is exact: ratios are counted first, and only distinct ones are gathered.
    """
    lengths = F.length("completion") / F.length("prompt")
    rows = trusted.where(F.col("prompt").isNotNull() & F.col("completion").isNotNull())
    ratios = rows.groupBy(TYPE, lengths.alias("ratio"), (F.length("completion") < F.length("prompt")).alias("shorter")).agg(F.count(F.lit(1)).alias("n"))
    per_type = ratios.groupBy(TYPE).agg(
        F.sum("n").alias("replies"),
        F.expr("percentile(ratio, 0.5, n)").alias("median_ratio"),
        F.sum(F.when(F.col("shorter"), F.col("n")).otherwise(0)).alias("shorter_replies"),
    )
    texts = rows.groupBy(TYPE, F.sha2("completion", 256).alias("reply")).agg(F.lit(1).alias("one")).groupBy(TYPE).agg(F.count(F.lit(1)).alias("distinct_replies"))
    per_type, texts = per_type.alias("p"), texts.alias("t")
    return per_type.join(texts, F.col(f"p.{TYPE}").eqNullSafe(F.col(f"t.{TYPE}"))).select(
        f"p.{TYPE}", "replies", "median_ratio", "shorter_replies", "distinct_replies"
    )


def dashboard_cube(d: DataFrame) -> DataFrame:
    """Cases, types and agencies by every subset of load month, type and agency.

    ``by_month``, ``by_type`` and ``by_agency`` tell the axes that a row is split by from
    null names. Case rows are counted once; all subtotals are made from these counts.
    """
    counts = count_rows(d, ["ano", "mes", TYPE, AGENCY], "n")
    axes = counts.select("n", F.struct("ano", "mes").alias("month"), F.col(TYPE).alias("type"), F.col(AGENCY).alias("agency"), TYPE, AGENCY)
    totals = axes.cube("month", "type", "agency").agg(
        *[(F.grouping(axis) == 0).alias(f"by_{axis}") for axis in ("month", "type", "agency")],
        F.sum("n").alias("cases"),
        F.count_distinct(TYPE).alias("types"),
        F.count_distinct(AGENCY).alias("agencies"),
    )
    return totals.select(
        "by_month", "by_type", "by_agency", "month.ano", "month.mes", F.col("type").alias(TYPE), F.col("agency").alias(AGENCY), "cases", "types", "agencies"
    )
