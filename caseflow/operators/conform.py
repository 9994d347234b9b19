"""One name for each real case type and agency, whatever case and accents they were typed with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.profile import fold_name
from caseflow.operators.ranking import count_rows
from caseflow.session import broadcast_within, row_bytes

# Largest list of changed spellings broadcast to the case rows.
MAX_SPELLINGS_BYTES = 256 * 1024 * 1024


def merged_names(rows: DataFrame, column: str) -> DataFrame:
    """Every non-null spelling in ``column`` with the name it is merged into, as (spelling, merged_name, rows).

    Spellings that differ only in case or accents are one name: the spelling with the most
    rows, ties by ascending binary order. Folding runs on the distinct spellings only.
    """
    counted = count_rows(rows.where(F.col(column).isNotNull()), [column], "rows").withColumnRenamed(column, "spelling")
    folded = counted.withColumn("folded_name", fold_name("spelling"))
    first = F.min(F.struct((-F.col("rows")).alias("order"), "spelling"))["spelling"]
    chosen = folded.groupBy("folded_name").agg(first.alias("merged_name"))
    return folded.join(chosen, "folded_name").select("spelling", "merged_name", "rows")


def with_merged_names(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """The rows with the spellings in ``column`` replaced; null and unknown spellings stay.

    Only changed spellings are joined; their measured list is broadcast up to
    MAX_SPELLINGS_BYTES, so a frequent name never gathers in one task.
    """
    changed = names.where("spelling != merged_name").select(F.col("spelling").alias("_spelling"), F.col("merged_name").alias("_merged_name"))
    small = broadcast_within(changed, row_bytes(changed), MAX_SPELLINGS_BYTES)
    joined = rows.join(small, F.col(column) == F.col("_spelling"), "left")
    return joined.withColumn(column, F.coalesce("_merged_name", column)).drop("_spelling", "_merged_name")
