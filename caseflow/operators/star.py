"""Star schema over trusted case rows: four dimensions and one fact of cases."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import calendar_parts, parse_instant
from caseflow.operators.keys import number_members
from caseflow.schema import (
    AGENCY,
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
from caseflow.session import broadcast_within, row_bytes, saved_table

# Largest dimension broadcast to the fact joins.
MAX_DIMENSION_BYTES = 256 * 1024 * 1024

SAFETY_PAIR = [PROMPT_TAGS_CLEAN, RESPONSE_TAGS_CLEAN]
FACT_COLUMNS = ["sk_tipo", "sk_orgao", "sk_safety", "sk_tempo", SUBJECT, "quantidade"]


def distinct_members(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of one or more columns; null is a member."""
    return rows.select(*columns).distinct()


def build_dimension(rows: DataFrame, columns: list[str], key: str, method: str = "auto") -> DataFrame:
    """Distinct members of ``columns`` numbered densely in binary order, key first.

    The members are written once, so the case rows are read once for each dimension; a
    large dimension is numbered across many tasks.
    """
    members = saved_table(distinct_members(rows, columns), key)
    numbered = number_members(members, columns, key, method=method)
    return numbered.select(key, *columns)


def dim_type(trusted: DataFrame, method: str = "auto") -> DataFrame:
    """Type dimension (sk_tipo, tipo_manifestacao)."""
    return build_dimension(trusted, [TYPE], "sk_tipo", method)


def dim_agency(trusted: DataFrame, method: str = "auto") -> DataFrame:
    """Agency dimension (sk_orgao, nome_orgao); case-sensitive."""
    return build_dimension(trusted, [AGENCY], "sk_orgao", method)


def dim_safety(trusted: DataFrame, method: str = "auto") -> DataFrame:
    """Observed pairs of clean prompt and response tags (not their cross product)."""
    return build_dimension(trusted, SAFETY_PAIR, "sk_safety", method)


def dim_time(trusted: DataFrame, method: str = "auto") -> DataFrame:
    """One row per distinct load instant with its UTC calendar parts."""
    instants = trusted.select(parse_instant(INGESTED_AT).alias("ingested_at"))
    numbered = build_dimension(instants, ["ingested_at"], "sk_tempo", method)
    return numbered.withColumns(calendar_parts("ingested_at"))


def lookup_key(
    rows: DataFrame, dim: DataFrame, columns: list[str], key: str, null_safe: bool = False
) -> DataFrame:
    """Attach a dimension's surrogate key by its natural key columns (left join).

    Plain equality never matches null, so a null natural key keeps a null surrogate key;
    ``null_safe`` matches null to the null member instead. The join keeps the row count,
    because natural keys are unique in a dimension.
    """
    lookup = dim.select(key, *[F.col(c).alias(f"_k_{c}") for c in columns])
    conds = [
        rows[c].eqNullSafe(lookup[f"_k_{c}"]) if null_safe else rows[c] == lookup[f"_k_{c}"]
        for c in columns
    ]
    joined = rows.join(lookup, reduce(lambda x, y: x & y, conds), "left")
    return joined.drop(*[f"_k_{c}" for c in columns])


@dataclass
class Star:
    """The four dimensions and the fact of one star build."""

    dim_tipo: DataFrame
    dim_orgao: DataFrame
    dim_safety: DataFrame
    dim_tempo: DataFrame
    fato_manifestacoes: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables by name, dimensions first, in write order."""
        return {
            DIM_TYPE: self.dim_tipo,
            DIM_AGENCY: self.dim_orgao,
            DIM_SAFETY: self.dim_safety,
            DIM_TIME: self.dim_tempo,
            FACT: self.fato_manifestacoes,
        }


def build_fact(
    trusted: DataFrame,
    dims: dict[str, DataFrame],
    null_safe: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One fact row per trusted row: columns to ``keep``, the four surrogate keys, the subject and 1.

    ``null_safe`` applies to the type and agency keys only; tag pairs are never null and
    an unparsable load text keeps a null time key either way.
    """
    rows = trusted.withColumn("ingested_at", parse_instant(INGESTED_AT))
    rows = lookup_key(rows, dims[DIM_TYPE], [TYPE], "sk_tipo", null_safe)
    rows = lookup_key(rows, dims[DIM_AGENCY], [AGENCY], "sk_orgao", null_safe)
    rows = lookup_key(rows, dims[DIM_SAFETY], SAFETY_PAIR, "sk_safety")
    rows = lookup_key(rows, dims[DIM_TIME], ["ingested_at"], "sk_tempo")
    return rows.select(
        *keep, "sk_tipo", "sk_orgao", "sk_safety", "sk_tempo", SUBJECT, F.lit(1).alias("quantidade")
    )


def build_dimensions(trusted: DataFrame, method: str = "auto", measure: bool = True) -> dict[str, DataFrame]:
    """The four dimensions of a trusted table.

    With ``measure`` the size of each dimension is summed up; up to MAX_DIMENSION_BYTES
    it is broadcast to the fact joins, beyond that they shuffle.
    """
    dims = {
        DIM_TYPE: dim_type(trusted, method),
        DIM_AGENCY: dim_agency(trusted, method),
        DIM_SAFETY: dim_safety(trusted, method),
        DIM_TIME: dim_time(trusted, method),
    }
    if measure:
        dims = {name: broadcast_within(df, row_bytes(df), MAX_DIMENSION_BYTES) for name, df in dims.items()}
    return dims


def build_star(trusted: DataFrame, method: str = "auto", null_safe: bool = False) -> Star:
    """Dimensions and fact of a trusted table, as lazy DataFrames."""
    dims = build_dimensions(trusted, method)
    fact = build_fact(trusted, dims, null_safe)
    return Star(dims[DIM_TYPE], dims[DIM_AGENCY], dims[DIM_SAFETY], dims[DIM_TIME], fact)


def denormalize(fact: DataFrame, dim_tipo_df: DataFrame, dim_orgao_df: DataFrame) -> DataFrame:
    """Fact rows with type and agency names restored; a null key gives a null name."""
    rows = fact.join(dim_tipo_df, "sk_tipo", "left").join(dim_orgao_df, "sk_orgao", "left")
    return rows.select(*FACT_COLUMNS, TYPE, AGENCY)


def star_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each star table as (table_name, row_count)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


_DIM_KEYS = ((DIM_TYPE, "sk_tipo"), (DIM_AGENCY, "sk_orgao"), (DIM_SAFETY, "sk_safety"), (DIM_TIME, "sk_tempo"))


def star_integrity(star: Star) -> DataFrame:
    """Per dimension: members, key range, members no fact row points to, and fact rows
    with a null key for it."""
    fact = star.fato_manifestacoes
    tables = star.tables()
    summaries, unreferenced = [], []
    for name, key in _DIM_KEYS:
        dim = tables[name]
        summaries.append(
            dim.agg(
                F.count(F.lit(1)).alias("members"),
                F.min(key).alias("min_key"),
                F.max(key).alias("max_key"),
            ).withColumn("table_name", F.lit(name))
        )
        used = fact.select(key).where(F.col(key).isNotNull()).distinct()
        unreferenced.append(
            dim.join(used, key, "left_anti")
            .agg(F.count(F.lit(1)).alias("unreferenced_members"))
            .withColumn("table_name", F.lit(name))
        )
    null_counts = fact.agg(
        *[F.count_if(F.col(key).isNull()).alias(name) for name, key in _DIM_KEYS]
    ).unpivot([], [name for name, _ in _DIM_KEYS], "table_name", "null_fact_keys")
    return (
        reduce(DataFrame.unionByName, summaries)
        .join(reduce(DataFrame.unionByName, unreferenced), "table_name")
        .join(null_counts, "table_name")
        .select("table_name", "members", "min_key", "max_key", "unreferenced_members", "null_fact_keys")
    )
