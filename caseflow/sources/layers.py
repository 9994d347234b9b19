"""Parquet layers, the star tables and JSON reports.

Every write replaces the previous content of its own directory; nothing is appended.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from caseflow.schema import STAR_TABLES


def write_layer(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (a file or a directory of parts)."""
    return spark.read.parquet(path)


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row frame as one JSON document (one part file) under ``path``.

    Spark writes UTF-8 without escaping accents.
    """
    doc.coalesce(1).write.mode("overwrite").json(path)


def read_json_document(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON document written by ``write_json_document`` with its own schema, so
    maps stay maps."""
    return spark.read.schema(schema).json(path)


def write_star(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Replace each star table under ``root/<name>``, dimensions first, then the fact."""
    paths = {}
    for name in STAR_TABLES:
        path = posixpath.join(root, name)
        write_layer(tables[name], path)
        paths[name] = path
    return paths


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five star tables written under ``root``."""
    return {name: read_layer(spark, posixpath.join(root, name)) for name in STAR_TABLES}
