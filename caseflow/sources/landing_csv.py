"""Batch reading of landing CSV files, each by its own header.

The first line of each file is read before its records, so that files with equal headers
can be read together by Spark's CSV reader. It streams through a file: a file may be larger
than a task's memory.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import null_if_token
from caseflow.functions.text import token_array
from caseflow.schema import LANDING_COLUMNS

BYTE_ORDER_MARK = "\ufeff"
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_record"}

# A quoted field with the comma or line start before it.
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'


def _names(fields: str) -> list[str]:
    return [field.split()[0] for field in fields.split(",") if field.strip()]


def file_headers(spark: SparkSession, path: str, partitions: str = "") -> DataFrame:
    """One row per file below ``path`` that has a line: csv_file, the columns its folders hold, header_line."""
    names = _names(partitions)
    lines = spark.read.schema(", ".join(["value string"] + [partitions] * bool(partitions))).text(path).select(
        F.col("_metadata.file_path").alias("csv_file"), "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"), F.ltrim("value", F.lit(BYTE_ORDER_MARK)).alias("line"), *names
    )
    first = lines.where("file_block_start = 0 AND line != ''").groupBy("csv_file", *names)
    return first.agg(F.min_by("line", "place").alias("header_line"))


def header_names(line: str) -> list[str]:
    """The column names in a header line."""
    return next(csv.reader([line]))


def _readable(uri: str) -> str:
    """A file's URI as a path for the reader: decoded, and without meaning as a pattern."""
    from urllib.parse import unquote

    return "".join("\\" + c if c in "{}[]*?\\" else c for c in unquote(uri))


def read_by_header(spark: SparkSession, headers: DataFrame, columns: tuple[str, ...], root: str | None = None, partitions: str = "") -> DataFrame:
    """Data records of the files in ``headers`` (as from ``file_headers``), all fields as text.

    Columns: csv_file, ``too_long`` (the record has more fields than its header), then
    ``columns`` bound by name; those a file lacks and the missing fields of short records are
    null. If ``root`` is given, folders below it hold the ``partitions`` columns. The list of
    files is held by the driver, as for any Spark read; there is one scan for each different
    header.
    """
    files: dict[str, list[str]] = {}
    for row in headers.select("header_line", "csv_file").collect():
        files.setdefault(row["header_line"], []).append(_readable(row["csv_file"]))
    names = _names(partitions)
    found = None
    for line, paths in sorted(files.items()):
        header = header_names(line)
        fields = ", ".join([f"_c{i} string" for i in range(len(header))] + ["_record string"] + [partitions] * bool(partitions))
        reader = spark.read.schema(fields).options(**CSV_OPTIONS)
        rows = (reader.option("basePath", root) if root else reader).csv(paths)
        # Spark keeps the text of a record only if its number of fields differs from the header's.
        width = F.size(F.split(F.regexp_replace("_record", QUOTED_FIELD, "$1"), ",", -1))
        bound = rows.select(
            F.col("_metadata.file_path").alias("csv_file"),
            (F.col("_record").isNotNull() & (width > len(header))).alias("too_long"),
            *[(F.col(f"_c{header.index(c)}") if c in header else F.lit(None).cast("string")).alias(c) for c in columns],
            *names,
        )
        found = bound if found is None else found.unionByName(bound)
    if found is None:
        return spark.createDataFrame([], ", ".join(["csv_file string, too_long boolean", *[f"{c} string" for c in columns]] + [partitions] * bool(partitions)))
    return found


def without_null_tokens(columns: tuple[str, ...]) -> list[Column]:
    """The columns with null tokens as null."""
    tokens = token_array()
    return [null_if_token(c, tokens).alias(c) for c in columns]


def read_landing_csv(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of landing CSV files as strings, bound to the landing columns by header name.

    Files may have their columns in any order, lack some or have more (kept if named in
    ``extra``). Records with fewer fields are padded with null, null tokens become null. A
    record with more fields than its file's header fails the read and names the file.
    landing_file is the bare file name.
    """
    columns = (*LANDING_COLUMNS, *extra)
    rows = read_by_header(spark, file_headers(spark, path), columns)
    name = F.url_decode(F.replace(F.element_at(F.split("csv_file", "/"), -1), F.lit("+"), F.lit("%2B")))
    too_long = F.raise_error(F.concat(name, F.lit(": a record has more fields than the header"))).cast("boolean")
    return rows.where(F.when(F.col("too_long"), too_long).otherwise(F.lit(True))).select(name.alias("landing_file"), *without_null_tokens(columns))
