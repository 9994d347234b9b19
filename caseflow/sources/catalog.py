"""Registering the star tables in the SQL catalog and querying them by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from caseflow.schema import DIM_TYPE, FACT, STAR_TABLES

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Cases per type name, through the catalog; :tipo NULL means every type.
CASES_PER_TYPE_SQL = """
SELECT d.tipo_manifestacao, COUNT(*) AS cases
FROM {db}.{fact} AS f
JOIN {db}.{dim_type} AS d ON f.sk_tipo = d.sk_tipo
WHERE :tipo IS NULL OR d.tipo_manifestacao = :tipo
GROUP BY d.tipo_manifestacao
"""


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def register_star(spark: SparkSession, database: str, paths: dict[str, str], location: str) -> None:
    """Create the database if missing and register (or replace) the five star tables
    over their Parquet paths, then refresh them so queries see the current files."""
    db = _check_name(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    for name in STAR_TABLES:
        qualified = f"{db}.{_check_name(name)}"
        if spark.catalog.tableExists(qualified):
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=paths[name], source="parquet")
        spark.catalog.refreshTable(qualified)


def refresh_star(spark: SparkSession, database: str) -> None:
    """Drop cached file listings after the star files were overwritten."""
    for name in STAR_TABLES:
        spark.catalog.refreshTable(f"{_check_name(database)}.{name}")


def cases_per_type(spark: SparkSession, database: str, tipo: str | None = None) -> DataFrame:
    """Ad hoc SQL through the catalog: fact rows per referenced type name.

    Fact rows with a null type key match no dimension row and are not counted.
    """
    sql = CASES_PER_TYPE_SQL.format(db=_check_name(database), fact=FACT, dim_type=DIM_TYPE)
    return spark.sql(sql, args={"tipo": tipo})
