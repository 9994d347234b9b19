"""Templates behind agency replies, and cases that still wait for one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import normalize_whitespace, parse_instant
from caseflow.schema import AGENCY, COMPLETION, INGESTED_AT

# A word with a capital first letter; what may join two of them in a name; a number.
CAPITAL_WORD = r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]*+"
NAME_JOINER = r"(?:[ '-]| (?:de|da|do|das|dos|e) )"
NUMBER = r"[0-9](?:[0-9.,/:-]*[0-9])?"

# Stands for a capital word while names are put together; never part of a text.
_MARK = "\uffff"


def reply_template(reply: str | Column) -> Column:
    """A reply with white space collapsed, every name as '@' and every number as '#'.

    A name is a run of capitalised words with their joiners, so openings of sentences count
    as well. Joiners go one by one, which keeps long runs of capitals from exhausting the stack.
    """
    marked = F.regexp_replace(normalize_whitespace(reply), CAPITAL_WORD, _MARK)
    joined = F.regexp_replace(marked, f"(?<={_MARK}){NAME_JOINER}{_MARK}", "")
    return F.regexp_replace(F.replace(joined, F.lit(_MARK), F.lit("@")), NUMBER, "#")


def reply_template_groups(replies: DataFrame) -> DataFrame:
    """Templates with a letter that two or more replies share, with their use and one example.

    Equal replies of an agency are counted where they are read, so a standard text that is
    sent very often moves once from each task.
    """
    rows = replies.where(F.col(COMPLETION).isNotNull())
    counted = rows.groupBy(COMPLETION, normalize_whitespace(AGENCY).alias(AGENCY)).agg(F.count(F.lit(1)).alias("n"))
    groups = counted.groupBy(reply_template(COMPLETION).alias("template")).agg(
        F.sum("n").alias("replies"),
        F.count_distinct(COMPLETION).alias("distinct_replies"),
        F.count_distinct(AGENCY).alias("agencies"),
        F.min(COMPLETION).alias("example"),
    )
    return groups.where((F.col("replies") >= 2) & F.col("template").rlike(r"\p{L}"))


def agency_backlog_by_month(trusted: DataFrame) -> DataFrame:
    """Cases, unanswered cases and the backlog so far, for every agency in every month of the loads.

    Any reply text counts as an answer, a blank one too. Months without cases have zeros, so
    that each agency's backlog is one line without gaps.
    """
    month = F.trunc(parse_instant(INGESTED_AT), "month").alias("month")
    counted = trusted.groupBy(AGENCY, month).agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col(COMPLETION).isNull()).alias("unanswered"))
    span = counted.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    by_agency = counted.groupBy(AGENCY).agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("cases", "unanswered")))).alias("months"))
    every = by_agency.join(F.broadcast(span)).select(AGENCY, "months", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    found = F.try_element_at("months", F.col("month"))
    so_far = F.aggregate(
        F.map_entries("months"), F.lit(0).cast("long"), lambda total, e: total + F.when(e["key"] <= F.col("month"), e["value"]["unanswered"]).otherwise(0)
    )
    return every.select(
        AGENCY,
        F.year("month").alias("ano"),
        F.month("month").alias("mes"),
        F.coalesce(found["cases"], F.lit(0)).cast("long").alias("cases"),
        F.coalesce(found["unanswered"], F.lit(0)).cast("long").alias("unanswered"),
        so_far.alias("backlog"),
    )
